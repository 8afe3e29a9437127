"""Spot signatures and their comparison on small texts."""

from pyspark.sql import functions as F

from wattlake.llm.spot_signatures import fingerprint, likeness, spots

TEXTS = [
    None, "", " -- ", "Menu Login Help", "The quick fox, and the LAZY brown dog of Berlin!", "the quick fox and the lazy brown dog of berlin",
    "the quick fox and the lazy brown cat of berlin", "the of and", "der Hund " * 3000,
]


def test_fingerprints(spark):
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "id int, text string").withColumn("s", spots(F.col("text")))
    found = {r["id"]: r for r in rows.select("id", F.size("s").alias("n"), fingerprint(F.col("s")).alias("f")).collect()}
    # The quick fox; the lazy brown dog; of berlin.
    assert [found[i]["n"] for i in range(len(TEXTS))] == [0, 0, 0, 1, 3, 3, 3, 1, 1]
    assert found[4]["f"] == found[5]["f"] != found[6]["f"]
    assert found[0]["f"] == ""


def test_likeness(spark):
    cases = [([], [], 1.0), ([1], [], 0.0), ([1, 2, 3], [2, 3, 4], 0.5), ([1, 2], [1, 2], 1.0), ([1], list(range(1, 31)), 0.0), ([1], list(range(1, 11)), 0.1)]
    rows = spark.createDataFrame(cases, "a array<long>, b array<long>, want double")
    assert all(r[0] == r[1] for r in rows.select(likeness(F.col("a"), F.col("b")), "want").collect())
