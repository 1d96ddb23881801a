"""Queries over oracle responses and other source data upstream of the raw table."""

from pyspark.sql import DataFrame, SparkSession

from parwatch import schemas
from parwatch.operators import feeds, ingest, snapshots
from parwatch.plans import loads
from parwatch.sources.inputs import read_table, read_tables
from parwatch.sources.warehouse import Warehouse

_VALID_ADDRESS_SQL = "regexp_full_match(lower(feed_address), '0x[0-9a-f]{40}')"
_WELL_FORMED_RESULT_SQL = "regexp_full_match(result, '0x[0-9a-fA-F]{320}')"
_POSITIVE_ANSWER_SQL = (
    "(substr(result, 67, 1) < '8' AND ltrim(substr(result, 67, 64), '0') <> '')"
)
VALID_RESPONSE_SQL = f"""
coalesce(error IS NULL AND {_WELL_FORMED_RESULT_SQL} AND decimals BETWEEN 0 AND 255 AND {_POSITIVE_ANSWER_SQL}, false)
"""
_REJECTION_CASES_SQL = f"""
WHEN error IS NOT NULL THEN 'call_failed'
WHEN result IS NULL OR NOT {_WELL_FORMED_RESULT_SQL} THEN 'malformed'
WHEN decimals IS NULL OR decimals NOT BETWEEN 0 AND 255 THEN 'bad_decimals'
WHEN NOT {_POSITIVE_ANSWER_SQL} THEN 'not_positive'
"""
_POLL_SECOND_SQL = "epoch_us(polled_at) // 1000000"
_POLL_DATE_SQL = "CAST(make_timestamp(epoch_us(polled_at)) AS DATE)"


def _limb_sql(word: int, limb: int) -> str:
    return f"CAST(TRY_CAST('0x' || substr(result, {3 + 64 * word + 16 * limb}, 16) AS UBIGINT) AS HUGEINT)"


def _word_sql(word: int, kind: str, signed: bool = False) -> str:
    """Build SQL that decodes one ABI word as the exact numeric type `kind`, or null on overflow."""
    top = f"lower(substr(result, {3 + 64 * word}, 32))"
    high = _limb_sql(word, 2)
    low = _limb_sql(word, 3)
    return f"""TRY_CAST(CASE
        WHEN {top} = repeat('0', 32) AND {high} < {2**63} THEN {high} * {2**64} + {low}
        WHEN {signed} AND {top} = repeat('f', 32) AND {high} > {2**63} THEN ({high} - {2**64}) * {2**64} + {low}
    END AS {kind})"""


_PRICE_SQL = f"""
coalesce(CAST(CAST({_word_sql(1, "HUGEINT")} AS VARCHAR) AS DOUBLE),
         {" + ".join(f"{_limb_sql(1, limb)} * pow(2, {192 - 64 * limb})" for limb in range(4))})
/ TRY_CAST('1e' || decimals AS DOUBLE)
"""


def snapshot_sql(responses: str = "rounds") -> str:
    """Build SQL that extracts watchlist prices from the valid rows of the `responses` relation."""
    return f"""
    SELECT {_POLL_SECOND_SQL} AS timestamp, token_symbol, {_PRICE_SQL} AS price, price - 1 AS deviation_from_peg
    FROM {responses}
    JOIN (SELECT token_symbol, lower(feed_address) AS address FROM feeds SEMI JOIN wanted USING (token_symbol))
      ON address = lower(feed_address)
    WHERE {_VALID_ADDRESS_SQL} AND {VALID_RESPONSE_SQL}
    """


def symbol_calls_sql(responses: str = "rounds") -> str:
    """Build SQL for each watchlist symbol's call outcomes. A symbol with no calls gets one row with the reason."""
    return f"""
    SELECT token_symbol, polled_at, error, CASE
        WHEN address IS NULL THEN 'no_feed' WHEN NOT is_valid THEN 'bad_address'
        WHEN polled_at IS NULL THEN 'not_polled' {_REJECTION_CASES_SQL}
        WHEN length(token_symbol) > 10 THEN 'too_long' ELSE 'loaded'
    END AS outcome
    FROM (SELECT DISTINCT token_symbol, lower(feed_address) AS address, {_VALID_ADDRESS_SQL} AS is_valid
          FROM wanted LEFT JOIN feeds USING (token_symbol))
    LEFT JOIN {responses} ON if(is_valid, address, NULL) = lower(feed_address)
    """


def read_poll_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the pending responses, the feed registry and the watchlist."""
    return read_tables(spark, data_dir, "rounds", "feeds", "wanted")


INGEST_SNAPSHOT_SQL = snapshot_sql()


def ingest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validated, timestamped prices from watchlist feed responses. Raise if there are none."""
    return loads.fetch_snapshot(*read_poll_inputs(spark, data_dir))


DECODE_ROUNDS_SQL = f"""
SELECT polled_at, lower(feed_address) AS feed_address, decimals, {_word_sql(0, "DECIMAL(25,0)")} AS round_id,
       {_word_sql(1, "DECIMAL(38,0)", signed=True)} AS answer, {_word_sql(2, "BIGINT")} AS started_at,
       {_word_sql(3, "BIGINT")} AS updated_at, {_word_sql(4, "DECIMAL(25,0)")} AS answered_in_round
FROM rounds WHERE error IS NULL AND {_WELL_FORMED_RESULT_SQL}
"""


def decode_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode well-formed responses into round ID, signed answer, start and update times, and answered-in round."""
    return ingest.decode_rounds(read_table(spark, data_dir, "rounds"))


REJECTED_RESPONSES_SQL = f"""
SELECT *, CASE
    WHEN NOT {_VALID_ADDRESS_SQL} OR lower(feed_address) NOT IN (SELECT lower(feed_address) FROM feeds)
        THEN 'unknown_feed'
    WHEN lower(feed_address) NOT IN (SELECT lower(feed_address) FROM feeds SEMI JOIN wanted USING (token_symbol))
        THEN 'not_wanted'
    {_REJECTION_CASES_SQL}
END AS reason
FROM rounds WHERE reason IS NOT NULL
"""


def rejected_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine responses that yield no price and return them with their rejection reasons."""
    warehouse = Warehouse.temporary(spark)
    loads.quarantine_responses(warehouse, *read_poll_inputs(spark, data_dir))
    return warehouse.recorded(loads.REJECTED_RESPONSES).drop("load_id")


MISSING_TOKENS_SQL = f"""
WITH calls AS (
    SELECT {_POLL_DATE_SQL} AS poll_date, lower(feed_address) AS address, count(*) AS calls,
           bool_or({VALID_RESPONSE_SQL}) AS priced
    FROM rounds WHERE {_VALID_ADDRESS_SQL} GROUP BY ALL
), expected AS (
    SELECT DISTINCT token_symbol, feed_address, lower(feed_address) AS address,
           unnest((SELECT list(DISTINCT {_POLL_DATE_SQL}) FROM rounds)) AS poll_date
    FROM wanted LEFT JOIN feeds USING (token_symbol)
)
SELECT poll_date, token_symbol,
       CASE WHEN feed_address IS NULL THEN 'no_feed' WHEN NOT {_VALID_ADDRESS_SQL} THEN 'bad_address'
            WHEN calls IS NULL THEN 'not_polled' ELSE 'fetch_failed' END AS reason,
       coalesce(calls, 0) AS calls
FROM expected LEFT JOIN calls USING (poll_date, address) WHERE priced IS NOT TRUE
"""


def missing_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watchlist symbols with no price on each poll date, along with the reason."""
    return ingest.missing_tokens(*read_poll_inputs(spark, data_dir))


FEED_REGISTRY_AUDIT_SQL = f"""
SELECT feed_address, token_symbol, {_VALID_ADDRESS_SQL} AS is_valid,
       coalesce(token_symbol IN (FROM wanted), false) AS is_wanted,
       count(token_symbol) OVER (PARTITION BY feed_address) AS symbols_at_address,
       coalesce(calls, 0) AS calls, last_polled_at
FROM (SELECT lower(feed_address) AS feed_address, token_symbol FROM feeds)
FULL JOIN (
    SELECT lower(feed_address) AS feed_address, count(*) AS calls, max(polled_at) AS last_polled_at
    FROM rounds GROUP BY 1
) USING (feed_address)
"""


def feed_registry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the feed registry against actual calls to find invalid, shared, unused and unregistered addresses."""
    return feeds.feed_registry_audit(*read_poll_inputs(spark, data_dir))


FEED_RELIABILITY_DAILY_SQL = f"""
SELECT lower(feed_address) AS feed_address, {_POLL_DATE_SQL} AS poll_date, count(*) AS calls,
       count(error) AS failed_calls, count(*) FILTER (error IS NULL AND NOT good) AS bad_responses,
       count(*) FILTER (good) AS good_calls, good_calls / calls AS success_rate, avg(age) AS mean_age_seconds,
       max(age) AS max_age_seconds, count(*) FILTER (age > 86400) AS stale_calls
FROM (
    SELECT *, {VALID_RESPONSE_SQL} AS good, if(good, {_POLL_SECOND_SQL} - {_word_sql(3, "BIGINT")}, NULL) AS age
    FROM rounds
)
GROUP BY 1, 2
"""


def feed_reliability_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute call failure and answer staleness metrics per feed and day."""
    return feeds.feed_reliability_daily(read_table(spark, data_dir, "rounds"))


ORACLE_UPDATES_SQL = f"""
SELECT lower(feed_address) AS feed_address, polled_at, {_word_sql(0, "DECIMAL(25,0)")} AS round_id,
       {_word_sql(1, "DECIMAL(38,0)")} AS answer, {_word_sql(3, "BIGINT")} AS updated_at, decimals,
       {_PRICE_SQL} AS price
FROM rounds WHERE {VALID_RESPONSE_SQL} AND round_id IS NOT NULL AND updated_at IS NOT NULL
"""

ORACLE_ROUND_HISTORY_SQL = f"""
SELECT *, price - lag(price) OVER feed AS price_change,
       updated_at - lag(updated_at) OVER feed AS seconds_since_previous,
       if(round_id - lag(round_id) OVER feed < {2**32},
          TRY_CAST(round_id - lag(round_id) OVER feed - 1 AS BIGINT), NULL)
           AS rounds_missed
FROM (
    SELECT feed_address, round_id, polled_at AS first_polled_at, count(*) OVER same_round AS polls, price, updated_at
    FROM ({ORACLE_UPDATES_SQL})
    WINDOW same_round AS (PARTITION BY feed_address, round_id)
    QUALIFY row_number() OVER (same_round ORDER BY polled_at, price DESC, updated_at DESC) = 1
)
WINDOW feed AS (PARTITION BY feed_address ORDER BY round_id)
"""


def oracle_round_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate polls by feed and round, adding the price change, update interval and missed round count."""
    return feeds.oracle_round_history(read_table(spark, data_dir, "rounds"))


READ_LANDED_RESPONSES_SQL = r"""
WITH opened AS (
    SELECT *, CAST(if(json_valid(raw_line), raw_line, 'null') AS JSON) AS line FROM response_lines
), judged AS (
    SELECT *, CASE
        WHEN regexp_full_match(raw_line, '[ \t\r]*') THEN 'blank'
        WHEN json_type(line) <> 'OBJECT' THEN 'corrupt'
        WHEN regexp_full_match(line ->> 'polled_at', '\d{4}-\d\d-\d\dT[\d:.]+(Z|[+-][\d:]+)')
             AND TRY_CAST(line ->> 'polled_at' AS TIMESTAMPTZ) IS NOT NULL
             AND json_type(line, 'feed_address') = 'VARCHAR'
             AND coalesce(json_type(line, 'decimals'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
             AND ((line ->> 'decimals') IS NULL OR TRY_CAST(line ->> 'decimals' AS INT) IS NOT NULL)
             AND coalesce(json_type(line, 'result'), 'NULL') IN ('NULL', 'VARCHAR')
             AND coalesce(json_type(line, 'error'), 'NULL') IN ('NULL', 'VARCHAR') THEN 'ok'
        ELSE 'invalid' END AS status, if(status = 'ok', line, NULL) AS response
    FROM opened
)
SELECT line_id, status, CAST(response ->> 'polled_at' AS TIMESTAMPTZ) AS polled_at,
       response ->> 'feed_address' AS feed_address, CAST(response ->> 'decimals' AS INT) AS decimals,
       response ->> 'result' AS result, response ->> 'error' AS error
FROM judged
"""


def read_landed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse landed JSON lines into response and quarantine tables, and return every line with its parse status."""
    parsed_df = loads.land_response_lines(
        Warehouse.temporary(spark), read_table(spark, data_dir, "response_lines")
    )
    return parsed_df.select("line_id", "status", *schemas.RESPONSE_COLUMNS)


def _csv_number_sql(name: str) -> str:
    field_sql = f"fields[list_position(names, '{name}')]"
    is_number = (
        rf"regexp_full_match({field_sql}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
    )
    return f"if({is_number} AND isfinite(TRY_CAST({field_sql} AS DOUBLE)), TRY_CAST({field_sql} AS DOUBLE), NULL)"


IMPORT_CSV_EXPORTS_SQL = rf"""
WITH split AS (
    SELECT *, regexp_replace(raw_line, '\r$', '') || ',' AS closed,
           regexp_extract_all(closed, '("(?:[^"]|"")*"|[^",][^,]*|),', 1) AS pieces,
           [if(piece[1] = '"', replace(piece[2:-2], '""', '"'), piece) FOR piece IN pieces] AS fields
    FROM export_lines
), headed AS (
    SELECT *, first([lower(field) FOR field IN fields]) OVER file AS names
    FROM split WINDOW file AS (PARTITION BY file_name ORDER BY line_id) QUALIFY row_number() OVER file > 1
)
SELECT line_id, file_name,
       TRY_CAST(regexp_extract(fields[list_position(names, 'timestamp')], '^[+-]?\d+$') AS BIGINT) AS timestamp,
       fields[list_position(names, 'token_symbol')] AS token, {_csv_number_sql("price")} AS price,
       {_csv_number_sql("deviation_from_peg")} AS deviation_from_1
FROM headed
WHERE array_to_string(pieces, ',') || ',' = closed AND len(fields) = len(names) AND timestamp IS NOT NULL
  AND length(token) BETWEEN 1 AND 10 AND price > 0
"""


def import_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a raw table from historical CSV exports and return the valid rows."""
    return loads.import_export_lines(
        Warehouse.temporary(spark), read_table(spark, data_dir, "export_lines")
    )


SNAPSHOT_SUMMARY_SQL = """
SELECT batch_id, count(*) AS row_count, avg(price) AS mean_price, avg(deviation_from_peg) AS mean_deviation,
       max(abs(deviation_from_peg)) AS max_abs_deviation, mean_deviation * 100 AS mean_deviation_pct,
       max_abs_deviation * 100 AS max_abs_deviation_pct
FROM snapshots GROUP BY batch_id
"""


def snapshot_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each snapshot batch."""
    return snapshots.snapshot_summary(
        read_table(spark, data_dir, "snapshots"), "batch_id"
    )


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each snapshot batch's load status and counts, with its prices as JSON records."""
    return snapshots.load_report(read_table(spark, data_dir, "snapshots"))
