"""Running a job over many samples so that one failing sample does not stop the others."""

from __future__ import annotations

from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def run_isolated(samples: DataFrame, work: Callable[[DataFrame], None]) -> dict[str, str]:
    """Run ``work`` on all ``samples`` (column ``sample_id``) together; where it fails, on each half of them.

    Halves are split again until the failing samples stand alone, so a sound cohort takes one job
    and each bad sample adds a few. Returns the failed samples with their errors. ``work`` must leave
    nothing visible when it fails.
    """
    key = F.xxhash64("sample_id")
    failed: dict[str, str] = {}
    groups = [(1, 0)]
    while groups:
        parts, part = groups.pop()
        group = samples.filter(F.pmod(key, F.lit(parts)) == part)
        some = group.limit(2).collect()
        if not some:
            continue
        try:
            work(group)
        except (PySparkException, Py4JJavaError) as error:
            if len(some) == 1:
                failed[some[0]["sample_id"]] = str(error).split("\n", 1)[0]
            else:
                groups += [(2 * parts, part), (2 * parts, part + parts)]
    return failed
