"""Fault injection, to verify that malformed lines are reported in the line accounting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.functions.draws import KeyedRandom

# Malformed replacement lines, chosen uniformly at random.
FAULTS = {
    "not_json": "{this line is not JSON",
    "cut_off": '{"ts":"2026-03-01T00:00:00Z","service":',
    "empty": "",
    "wrong_types": '{"ts":null,"status":"unknown"}',
}


def inject_faults(
    lines: DataFrame, key: str, fraction: float, seed: int = 42
) -> DataFrame:
    """Replace about ``fraction`` of ``raw_line`` values with faults, preserving the row count."""
    if not 0 <= fraction <= 1:
        raise ValueError(
            f"the share of malformed lines must be from 0 to 1, not {fraction}"
        )
    rng = KeyedRandom(F.col(key), seed)
    fault = F.when(
        rng.uniform("damaged") < fraction, rng.choice("fault", list(FAULTS.values()))
    )
    return lines.withColumn("raw_line", F.coalesce(fault, "raw_line"))
