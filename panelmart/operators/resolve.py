"""Entity resolution: free-text source names to canonical codes, with a hard gate.

Each distinct source name gets exactly one tier, the first that applies:

1. ``excluded``   the raw name has an ``exclude`` rule (even if it also has a
   mapping or matches the spine exactly);
2. ``exact``      its non-empty match key is a label key of the spine; no mapping
   rule can change such a code;
3. ``override``   its last ``map`` rule targets a code that exists in the spine;
4. ``unresolved`` everything else: a NULL name, an empty key, a mapping to NULL or
   to an unknown code, or no rule at all.

Rules and exclusions compare the raw name exactly, case and spaces included.

All operators work on *distinct* names, so the Python name folding and the joins
scale with the number of entities, never with the number of observations. The
only action is the gate (:func:`assert_resolved`), which must run even when no
later step reads its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelmart.functions.text import match_key
from panelmart.session import stash, stored_at

EXCLUDED, EXACT, OVERRIDE, UNRESOLVED = "excluded", "exact", "override", "unresolved"
RESOLVED_TIERS = (EXACT, OVERRIDE)


class UnresolvedNamesError(RuntimeError):
    """Resolution left names without a code; the run stops before anything is written."""

    def __init__(self, message: str, names: list[str], path: str):
        super().__init__(message)
        self.names = names
        self.total = len(names)
        self.path = path


def normalize_names(names: DataFrame, col: str = "country_name") -> DataFrame:
    """One row per distinct raw name: ``source_name`` and its ``match_key``."""
    distinct = names.select(F.col(col).alias("source_name")).distinct()
    return distinct.select("source_name", match_key("source_name").alias("match_key"))


def with_match_key(df: DataFrame, col: str) -> DataFrame:
    """``df`` with the ``match_key`` of ``col``, folded once per distinct value and joined back.

    Applied row by row, the key would also be copied by the optimizer into every
    filter on it, running the Python fold more than once per row.
    """
    keys = normalize_names(df.where(F.col(col).isNotNull()), col).withColumnRenamed("source_name", "_name")
    return df.join(keys, F.col(col) == F.col("_name"), "left").drop("_name")


def spine_lookup(spine: DataFrame) -> DataFrame:
    """Label match key to code; when several spine lines share a key the later line wins.

    ``spine`` is the canonical spine (``line_no``, ``iso3``, ``country_name``).
    Lines without a label or whose key is empty are skipped.
    """
    labels = spine.where(F.col("country_name").isNotNull()).select("line_no", "iso3", "country_name")
    keyed = with_match_key(labels, "country_name").where(F.col("match_key") != "")
    return keyed.groupBy("match_key").agg(
        F.max_by("iso3", "line_no").alias("iso3"),
        F.count(F.lit(1)).alias("n_lines"),
    )


def compile_overrides(rules: DataFrame, with_flags: bool = False) -> DataFrame:
    """Curated rules per raw name: exclusion flag, last mapping target, number of counted rules.

    Only the actions ``map`` and ``exclude``, spelled exactly, count. With
    ``with_flags`` a ``has_map`` column tells whether the name has any mapping rule.
    """
    counted = rules.where(F.col("action").isin("map", "exclude"))
    is_map = F.col("action") == "map"
    out = counted.groupBy("source_name").agg(
        F.bool_or(F.col("action") == "exclude").alias("excluded"),
        F.max_by(F.when(is_map, F.col("iso3")), F.when(is_map, F.col("line_no"))).alias("map_target"),
        F.count(F.lit(1)).alias("n_rules"),
        F.bool_or(is_map).alias("has_map"),
    )
    cols = ["source_name", "excluded", "map_target", "n_rules"] + (["has_map"] if with_flags else [])
    return out.select(*cols)


def resolve_names(names: DataFrame, spine: DataFrame, rules: DataFrame) -> DataFrame:
    """Tier and code for every distinct raw name of ``names`` (column ``country_name``).

    Returns ``source_name, match_key, tier, iso3`` plus ``map_target`` and
    ``has_map`` (whether a mapping rule exists), which the reports use.
    """
    keyed = normalize_names(names)
    lookup = spine_lookup(spine).select("match_key", F.col("iso3").alias("exact_iso3"))
    compiled = compile_overrides(rules, with_flags=True).select("source_name", "excluded", "map_target", "has_map")
    codes = spine.select(F.col("iso3").alias("map_target")).distinct().withColumn("target_known", F.lit(True))

    joined = (
        keyed.join(compiled, "source_name", "left")
        .join(lookup, "match_key", "left")
        .join(codes, "map_target", "left")
    )
    has_key = F.col("match_key").isNotNull() & (F.col("match_key") != "")
    tier = (
        F.when(F.coalesce(F.col("excluded"), F.lit(False)), F.lit(EXCLUDED))
        .when(has_key & F.col("exact_iso3").isNotNull(), F.lit(EXACT))
        .when(F.col("source_name").isNotNull() & F.coalesce(F.col("target_known"), F.lit(False)), F.lit(OVERRIDE))
        .otherwise(F.lit(UNRESOLVED))
    )
    return joined.select(
        "source_name",
        "match_key",
        tier.alias("tier"),
        F.when(tier == EXACT, F.col("exact_iso3")).when(tier == OVERRIDE, F.col("map_target")).alias("iso3"),
        "map_target",
        F.coalesce(F.col("has_map"), F.lit(False)).alias("has_map"),
    )


def resolved_mapping(resolution: DataFrame) -> DataFrame:
    """``source_name -> iso3`` for the names that resolved; excluded names are absent."""
    return resolution.where(F.col("tier").isin(*RESOLVED_TIERS)).select("source_name", "iso3")


def resolved_codes(resolution: DataFrame) -> DataFrame:
    """The distinct codes the data resolves to."""
    return resolved_mapping(resolution).where(F.col("iso3").isNotNull()).select("iso3").distinct()


def invalid_overrides(resolution: DataFrame) -> DataFrame:
    """Mapping rules resolution actually uses whose target is NULL or not in the spine."""
    return resolution.where((F.col("tier") == UNRESOLVED) & F.col("has_map")).select("source_name", "map_target")


def unresolved_names(resolution: DataFrame) -> DataFrame:
    """Every unresolved name with a reason: ``bad override`` or ``no match``."""
    return resolution.where(F.col("tier") == UNRESOLVED).select(
        "source_name",
        F.when(F.col("has_map"), F.lit("bad override")).otherwise(F.lit("no match")).alias("reason"),
        "map_target",
    )


def reconciliation_report(resolution: DataFrame) -> DataFrame:
    """One row: names in total and per tier, and the excluded names sorted by code point."""
    t = F.col("tier")
    return resolution.agg(
        F.count(F.lit(1)).alias("n_names"),
        F.count_if(t == EXACT).alias("n_exact"),
        F.count_if(t == OVERRIDE).alias("n_override"),
        F.count_if(t == EXCLUDED).alias("n_excluded"),
        F.count_if(t == UNRESOLVED).alias("n_unresolved"),
        F.sort_array(F.collect_list(F.when(t == EXCLUDED, F.col("source_name")))).alias("excluded_names"),
    )


def assert_resolved(resolution: DataFrame) -> None:
    """The resolution gate: raise, naming every unresolved name, when there is any.

    This is an action and runs immediately. A name whose mapping rule was used is
    listed with the target that is missing from the spine. The same rows, with
    their reasons, are stored as Parquet at the error's ``path``.
    """
    offenders = unresolved_names(resolution)
    if offenders.isEmpty():
        return
    stored = stash(offenders, "unresolved_names")
    rows = stored.orderBy(F.col("source_name").asc_nulls_first()).collect()
    listed = [
        f"{r['source_name']!r} (mapping rule targets {r['map_target']!r}, not in the spine)"
        if r["reason"] == "bad override" else repr(r["source_name"])
        for r in rows
    ]
    raise UnresolvedNamesError(
        f"{len(rows)} source name(s) could not be resolved; add a rule for each: " + "; ".join(listed),
        [r["source_name"] for r in rows],
        stored_at(stored),
    )


def override_audit(rules: DataFrame, observations: DataFrame, resolution: DataFrame, spine: DataFrame) -> DataFrame:
    """What every rule line does, and how many observations carry exactly its name.

    The first that fits: ``ignored`` (another action), ``unseen`` (no such name), ``applied`` (an
    exclusion), ``excluded`` (a mapping of an excluded name), ``exact`` (the name matches by itself),
    ``superseded`` (a later mapping counts), ``invalid`` (its target is not in the spine), ``applied``.
    """
    rows = observations.groupBy(F.col("country_name").alias("source_name")).agg(F.count(F.lit(1)).alias("_rows"))
    tiers = resolution.select("source_name", "tier")
    is_map = F.col("action") == "map"
    by_name = rules.groupBy("source_name").agg(
        F.coalesce(F.bool_or(F.col("action") == "exclude"), F.lit(False)).alias("_excluded"),
        F.max(F.when(is_map, F.col("line_no"))).alias("_last"))
    codes = spine.select("iso3").distinct().withColumn("_known", F.lit(True))
    joined = (rules.join(rows, "source_name", "left").join(tiers, "source_name", "left")
              .join(by_name, "source_name", "left").join(codes, "iso3", "left"))
    effect = (
        F.when(~F.coalesce(F.col("action").isin("map", "exclude"), F.lit(False)), "ignored")
        .when(F.col("_rows").isNull(), "unseen").when(F.col("action") == "exclude", "applied")
        .when(F.col("_excluded"), "excluded").when(F.col("tier") == EXACT, "exact")
        .when(F.col("line_no") < F.col("_last"), "superseded").when(F.col("_known").isNull(), "invalid").otherwise("applied")
    )
    return joined.select("line_no", "source_name", "action", "iso3",
                         F.coalesce("_rows", F.lit(0)).cast("long").alias("n_rows"), effect.alias("effect"))


def match_coverage(names: DataFrame, spine: DataFrame) -> DataFrame:
    """Source names split into spine hits and misses by match key alone, before any rule."""
    keyed = normalize_names(names)
    lookup = spine_lookup(spine).select("match_key", F.col("iso3").alias("lookup_iso3"))
    joined = keyed.join(lookup, "match_key", "left")
    hit = F.coalesce(F.col("match_key") != "", F.lit(False)) & F.col("lookup_iso3").isNotNull()
    return joined.select("source_name", "match_key", hit.alias("hit"), F.when(hit, F.col("lookup_iso3")).alias("iso3"))


def spine_collisions(spine: DataFrame) -> DataFrame:
    """Spine codes on several lines, and label keys carried by several codes, with the kept line.

    A repeated code keeps its first line (the dimension's rule); a shared key
    keeps the code of its last line (the lookup's rule).
    """
    codes = (
        spine.groupBy("iso3")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.min_by("country_name", "line_no").alias("winner"))
        .where(F.col("n_lines") > 1)
        .select(F.lit("code").alias("kind"), F.col("iso3").alias("value"), "n_lines", "winner")
    )
    keyed = with_match_key(spine.where(F.col("country_name").isNotNull()), "country_name").where(F.col("match_key") != "")
    keys = (
        keyed.groupBy("match_key")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_distinct("iso3").alias("n_codes"),
            F.max_by("iso3", "line_no").alias("winner"),
        )
        .where(F.col("n_codes") >= 2)
        .select(F.lit("match_key").alias("kind"), F.col("match_key").alias("value"), "n_lines", "winner")
    )
    return codes.unionByName(keys)


def _pairs_by_rarity(texts: DataFrame, text: str, frequency: DataFrame) -> DataFrame:
    """Every distinct pair of neighbouring letters of each text, numbered from 0 from the rarest on (``{text}_place``)."""
    place = F.row_number().over(Window.partitionBy(text).orderBy(F.coalesce("n_labels", F.lit(0)), "pair")) - 1
    return texts.withColumn("pair", F.explode("pairs")).drop("pairs").join(frequency, "pair", "left").withColumn(f"{text}_place", place).drop("n_labels")


def suggest_matches(resolution: DataFrame, spine: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` nearest spine label keys by edit distance for each name needing a rule.

    Names are those not matched exactly with a non-empty key; ties are broken by candidate key. Exact, but a name
    meets only labels that can be near: one edit changes at most two pairs of neighbouring letters, so texts within
    ``d`` edits have their rarest common pair among the ``2 d + 1`` rarest of each, unless neither has more than
    ``2 d`` pairs. ``d`` is each name's own: the distance of the ``k``-th best label among those that share one of its
    rarest pairs, or among the ``k`` shortest ones. Only a name that shares next to nothing with any label meets all
    others of a length within ``d``. Resolution is not changed.
    """
    pairs = lambda c: F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(c)), lambda i: F.substr(F.col(c), i, F.lit(2))))
    texts = lambda df, c: df.withColumn("pairs", F.filter(pairs(c), lambda p: F.length(p) == 2)).withColumn(f"{c}_pairs", F.size("pairs"))
    needing = resolution.where((F.col("tier") != EXACT) & (F.col("match_key") != "")).select("source_name", F.col("match_key").alias("name"))
    labels = stash(texts(spine_lookup(spine).select(F.col("match_key").alias("label"), "iso3"), "label"), "suggest-labels")
    shortest = [r.label for r in labels.orderBy(F.length("label"), "label").select("label").limit(k).collect()]
    if not shortest:
        return needing.limit(0).select("source_name", F.lit(0).alias("rank"), F.col("name").alias("match_key"), F.col("name").alias("iso3"), F.lit(0).alias("distance"))

    names = texts(needing.select("name").distinct(), "name")
    frequency = F.broadcast(labels.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n_labels")))  # 37 letters squared at most
    name_pairs = _pairs_by_rarity(names, "name", frequency)
    label_pairs = stash(_pairs_by_rarity(labels.drop("iso3"), "label", frequency), "suggest-pairs")

    distance = F.levenshtein("name", "label")
    order = Window.partitionBy("name").orderBy("distance", "label")
    best = lambda met: met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    likely = name_pairs.where("name_place < 3").join(label_pairs.where("label_place < 7"), "pair").select("name", "label").distinct()
    found = best(likely.withColumn("distance", distance)).where(F.col("rank") == k).select("name", F.col("distance").alias("found"))
    farthest = F.array_max(F.array(*[F.levenshtein("name", F.lit(s)) for s in shortest]))
    within = stash(names.join(found, "name", "left").select("name", "name_pairs", F.least("found", farthest).alias("d")), "suggest-bounds")

    both_short = (F.col("name_pairs") <= 2 * F.col("d")) & (F.col("label_pairs") <= 2 * F.col("d"))
    sharing = name_pairs.drop("name_pairs").join(within, "name").where(F.col("name_place") <= 2 * F.col("d")).join(label_pairs, "pair").where(
        (F.col("label_place") <= 2 * F.col("d")) & (F.abs(F.length("name") - F.length("label")) <= F.col("d")) & ~both_short)
    length = F.explode(F.sequence(F.length("name") - F.col("d"), F.length("name") + F.col("d")))
    unlike = within.where(F.col("name_pairs") <= 2 * F.col("d")).withColumn("length", length).join(
        labels.withColumn("length", F.length("label")), "length").where(both_short)
    met = sharing.select("name", "label", "d").distinct().unionByName(unlike.select("name", "label", "d"))
    nearest = best(met.withColumn("distance", distance).where(F.col("distance") <= F.col("d")))
    return needing.join(nearest, "name").join(labels.select("label", "iso3"), "label").select(
        "source_name", F.col("rank").cast("int").alias("rank"), F.col("label").alias("match_key"), "iso3", F.col("distance").cast("int").alias("distance"))
