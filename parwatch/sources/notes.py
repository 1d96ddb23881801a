"""Crash-safe persistence of a small JSON value on shared storage."""

import json
from contextlib import closing, suppress
from dataclasses import dataclass

from pyspark.sql import SparkSession

from parwatch.sources import files


@dataclass(frozen=True)
class VersionedStateFile:
    """Versioned state that alternates between two files, so the latest complete version is never overwritten."""

    spark: SparkSession
    location: str

    def read(self):
        """Return the latest value, or None if there is none."""
        return self._newest()[1]

    def write(self, value) -> None:
        """Write a new version of the value. Assumes a single writer."""
        version = self._newest()[0] + 1
        fs, hadoop_path = files.get_filesystem_and_path(self.spark, self._path(version))
        with closing(fs.create(hadoop_path)) as stream:
            stream.write(json.dumps([version, value]).encode())

    def _path(self, version: int) -> str:
        return f"{self.location}.{version % 2}.json"

    def _newest(self) -> list:
        versions = [[0, None]]
        for slot in range(2):
            fs, hadoop_path = files.get_filesystem_and_path(
                self.spark, self._path(slot)
            )
            if fs.exists(hadoop_path):
                with closing(fs.open(hadoop_path)) as stream, suppress(
                    json.JSONDecodeError
                ):
                    versions.append(json.loads(stream.readAllBytes()))
        return max(versions, key=lambda version: version[0])
