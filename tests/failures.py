"""Fault injection helpers that interrupt a job mid-write."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

from basketlake.sources.folders import Folder, collect_partitions


class Stopped(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stop_while_overwriting(location: str) -> Iterator[None]:
    """Fail the next write to ``location`` between deleting old rows and writing new ones.

    An append fails after writing its first row.
    """
    original_writer = Folder._writer

    def failing_writer(folder: Folder, df, keys, regroup, mode="overwrite"):
        if not re.sub(r"/layer-\d+$", "", folder.location).endswith(location):
            return original_writer(folder, df, keys, regroup, mode)
        if mode == "append":
            original_writer(folder, df.limit(1), keys, regroup, mode).save(
                folder.location
            )
        elif keys and tuple(keys) == folder.keys:
            for partition in collect_partitions(df, keys):
                empty_df = df.limit(0).drop(*keys)
                empty_df.write.mode("overwrite").parquet(folder.path_of(partition))
        raise Stopped

    with mock.patch.object(Folder, "_writer", failing_writer):
        yield
