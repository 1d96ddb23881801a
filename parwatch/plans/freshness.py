"""Detection of z-score table partitions that are stale relative to the raw table.

Raw files are immutable and uniquely named, so a day partition's *version* is the XOR of its file name hashes. A day's
z-scores depend on that day and the previous one. Those two versions form its *fingerprint* (or stamp), which the
warehouse records when the day is scored.
"""

from collections.abc import Collection, Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parwatch.functions.predicates import null_safe_isin
from parwatch.sources.warehouse import PartitionFingerprints, Warehouse

DayPartitions = Collection[date | None]
PartitionVersions = Mapping[date | None, int]


def source_file() -> Column:
    """Return a column with the base name of each row's input file."""
    return F.substring_index(F.input_file_name(), "/", -1).alias("source_file")


def versions_of(rows: DataFrame) -> PartitionVersions:
    """Compute the version of each ``event_date`` partition from the ``source_file`` values in ``rows``."""
    file_hashes = rows.select(
        "event_date", F.xxhash64("source_file").alias("name")
    ).distinct()
    return dict(file_hashes.groupBy("event_date").agg(F.bit_xor("name")).collect())


def raw_versions(
    warehouse: Warehouse, days: DayPartitions | None = None
) -> PartitionVersions:
    """Return raw partition versions for ``days`` (default: all). Uses one row per file and reads no data columns."""
    first_rows = warehouse.raw.read(days).filter(F.col("_metadata.row_index") == 0)
    return versions_of(first_rows.select("event_date", source_file()))


def expected_stamps(
    versions: PartitionVersions, days: DayPartitions
) -> PartitionFingerprints:
    """Return the fingerprints that ``days`` would have if scored at ``versions``. Empty partitions are omitted."""
    dependencies = {
        day: sorted(with_adjacent_days([day], -1)) for day in days if versions.get(day)
    }
    return {
        day: [versions.get(source_day, 0) for source_day in source_days]
        for day, source_days in dependencies.items()
    }


def stale_days(
    warehouse: Warehouse, versions: PartitionVersions, days: DayPartitions | None = None
) -> set[date | None]:
    """Return the partitions among ``days`` (default: all) whose recorded fingerprint does not match ``versions``."""
    recorded = warehouse.score_stamps()
    days = {*versions, *recorded} if days is None else days
    expected = expected_stamps(versions, days)
    return {day for day in days if recorded.get(day) != expected.get(day)}


def zscore_freshness(warehouse: Warehouse) -> DataFrame:
    """Return raw and scored row counts per UTC day, for either z-score variant.

    ``is_stale`` is true if raw rows for that day or the previous day were added, changed or removed since scoring.
    """
    stale_partitions = stale_days(warehouse, raw_versions(warehouse))
    raw = warehouse.raw.read().select("event_date", F.lit(True).alias("is_raw"))
    scored = warehouse.zscores.read().select("event_date", F.lit(False).alias("is_raw"))
    counts = F.count_if("is_raw").alias("raw_rows"), F.count_if(~F.col("is_raw")).alias(
        "scored_rows"
    )
    return (
        raw.union(scored)
        .groupBy("event_date")
        .agg(*counts)
        .withColumn("is_stale", null_safe_isin("event_date", stale_partitions))
    )


def with_adjacent_days(days: DayPartitions, step: int) -> set[date | None]:
    """Return ``days`` plus the day after (``step=1``) or before (``step=-1``) each one."""
    return {*days, *(day + timedelta(days=step) for day in days if day is not None)}
