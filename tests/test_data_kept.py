"""Nothing is lost: archive objects that do not parse, and loads merged one after the other."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quai.functions.json import LARGE_JSON_BYTES, parse_variant
from quai.plans.disruptions import disruption_upsert


def test_a_large_text_that_does_not_parse_fails_the_job(spark):
    text = F.concat(F.lit("["), F.repeat(F.lit("1,"), LARGE_JSON_BYTES // 2))
    with pytest.raises(Exception, match="does not parse"):
        spark.range(1).select(F.to_json(parse_variant(text))).collect()


def test_loads_add_up_in_either_order(spark, tables_root, workdir):
    pages = spark.read.parquet(f"{tables_root}/feed_pages.parquet")
    for part in (0, 1):
        pages.where(F.col("run_id") % 2 == part).write.parquet(f"{workdir}/{part}/feed_pages.parquet")
    whole = sorted(map(str, disruption_upsert(spark, tables_root).collect()))
    for table, order in (("a", (0, 1, 0)), ("b", (1, 0))):
        for part in order:
            merged = disruption_upsert(spark, f"{workdir}/{part}", f"{workdir}/{table}")
        assert sorted(map(str, merged.collect())) == whole
