"""Settings that reading a table gives to the session."""

import pytest

from apledger.session import LONGEST_COMPILED, METHOD_LIMIT
from apledger.sources.tables import read_table


@pytest.mark.parametrize("given, expected", [(None, LONGEST_COMPILED), ("20000", "20000")])
def test_reading_a_table_keeps_generated_functions_compiled(spark, scratch, given, expected):
    spark.range(3).write.parquet(f"{scratch}/numbers.parquet")
    before = spark.conf.get(METHOD_LIMIT, None)
    try:
        spark.conf.unset(METHOD_LIMIT)
        if given:
            spark.conf.set(METHOD_LIMIT, given)
        assert read_table(spark, scratch, "numbers").count() == 3
        assert spark.conf.get(METHOD_LIMIT) == expected
    finally:
        spark.conf.unset(METHOD_LIMIT)
        if before:
            spark.conf.set(METHOD_LIMIT, before)
