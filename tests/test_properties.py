"""Laws that hold for any input."""

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelmart.functions import match_key
from panelmart.operators import reshape
from panelmart.operators.resolve import resolve_names
from panelmart.sources.contracts import ingest_name_rules, ingest_spine

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
NAMES = st.lists(st.text(alphabet="aAbBéÉ ’-.ŁЖ1", min_size=0, max_size=8), min_size=1, max_size=12)


@SETTINGS
@given(names=NAMES)
def test_normalizing_twice_changes_nothing(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "n string").select(match_key("n").alias("k"))
    once = [r.k for r in df.collect()]
    twice = [r.k for r in df.select(match_key("k").alias("k")).collect()]
    assert once == twice


@SETTINGS
@given(names=NAMES)
def test_tiers_partition_the_distinct_names(spark, names):
    spine = ingest_spine(spark.createDataFrame([(1, "AAA", "ab"), (2, "BBB", "Ab-1")], "line_no bigint, iso3_code string, label_en string"))
    rules = ingest_name_rules(spark.createDataFrame([(1, names[0], "AAA", "map", ""), (2, names[-1], None, "exclude", "")],
                                                    "line_no bigint, source_name string, iso3 string, action string, note string"))
    res = resolve_names(spark.createDataFrame([(n,) for n in names], "country_name string"), spine, rules)
    counts = {r.tier: r["count"] for r in res.groupBy("tier").count().collect()}
    assert sum(counts.values()) == len(set(names)) == res.count()


@SETTINGS
@given(values=st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(2000, 2003),
                                  st.sampled_from(["Production", "Imports", "Arabica Production"]),
                                  st.one_of(st.none(), st.integers(-5, 50))), min_size=1, max_size=30))
def test_pivot_preserves_totals(spark, values):
    obs = spark.createDataFrame([(n, y, a, None if v is None else Decimal(v)) for n, y, a, v in values],
                                "country_name string, market_year int, attribute_description string, value decimal(18,4)")
    mapping = spark.createDataFrame([("a", "X"), ("b", "Y")], "source_name string, iso3 string")
    fact = reshape.build_measure_fact(obs, mapping)
    kept = [v or 0 for _, _, a, v in values if a in ("Production", "Imports")]
    total = fact.agg(F.sum(F.coalesce("production_kg", F.lit(0)) + F.coalesce("imports_kg", F.lit(0)))).first()[0] or 0
    assert Decimal(total) == Decimal(sum(kept) * 60000)


@SETTINGS
@given(parts=st.integers(1, 9))
def test_repartitioning_keeps_the_fact(spark, parts):
    obs = spark.createDataFrame([("a", 2000 + i % 3, "Production", Decimal(i)) for i in range(40)],
                                "country_name string, market_year int, attribute_description string, value decimal(18,4)")
    mapping = spark.createDataFrame([("a", "X")], "source_name string, iso3 string")
    base = sorted(reshape.build_measure_fact(obs, mapping).collect())
    assert sorted(reshape.build_measure_fact(obs.repartition(parts), mapping).collect()) == base


@SETTINGS
@given(
    rows=st.lists(st.tuples(st.sampled_from(["hot", "hot", "hot", "b", "c", None]), st.integers(0, 5)), max_size=60),
    parts=st.integers(1, 7),
)
def test_ranking_within_groups_equals_a_sort_per_group(spark, rows, parts):
    from panelmart.operators.panel import rank_within_groups

    df = spark.createDataFrame([(g, s, i) for i, (g, s) in enumerate(rows)], "g string, score int, id int")
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    try:
        out = rank_within_groups(df, "g", [F.col("score").desc(), F.col("id").asc()]).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    expected = {}
    for g in {g for g, _ in rows}:
        members = sorted(((s, i) for i, (gg, s) in enumerate(rows) if gg == g), key=lambda t: (-t[0], t[1]))
        expected.update({i: pos for pos, (_, i) in enumerate(members, 1)})
    assert {r.id: r["rank"] for r in out} == expected
    assert len(out) == len(rows)


UNIT = st.one_of(st.none(), st.floats(0, 1))


@SETTINGS
@given(
    rows=st.lists(st.tuples(st.one_of(st.none(), st.floats(0, 50)), st.one_of(st.none(), st.floats(-1, 5)), UNIT, UNIT),
                  min_size=1, max_size=12),
    weights=st.tuples(*[st.floats(0, 1)] * 4),
)
def test_scores_stay_between_zero_and_one(spark, rows, weights):
    from panelmart.plans import scoring

    data = [(f"C{i:02d}", "n", "c", 30_000_000, 1, p, s, None, q, g) for i, (p, g, s, q) in enumerate(rows)]
    cands = spark.createDataFrame(
        data, "iso3 string, country_name string, continent string, population bigint, market_size_kg int, "
        "kg_per_capita double, size_score double, growth_score double, population_score double, per_capita_growth_5y double")
    scored = scoring.composite_scores(scoring.candidate_scores(cands), scoring.Strategy(*weights, 0))
    for r in scored.collect():
        for c in ("headroom_score", "pcgrowth_score", "composite"):
            assert r[c] is not None and -1e-9 <= r[c] <= 1 + 1e-9, (c, r)
