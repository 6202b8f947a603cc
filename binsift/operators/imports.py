"""Import tables: ordinal names, import tokens, import hash and import similarity.

The import table arrives as rows ``(path, dll_pos, func_pos, dll, func, ordinal)``
from an outside parser. Ordinal lookups are an equi-join (Spark broadcasts the
fixed ordinal list when its size is under the broadcast threshold and falls
back to a sort-merge join otherwise). Similarity uses prefix filtering over
distinct token sets, so candidate pairs come from an equi-join on rare
tokens instead of comparing every pair of samples.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.labels import import_library


def resolve_ordinals(import_entries: DataFrame, ordinal_names: DataFrame, keep_ordinal: bool = False) -> DataFrame:
    """Each import entry with ``name``: func, else the listed ordinal name, else ``ord<N>``.

    The entries are read once. Only those imported by ordinal alone have a key
    to look up. Where the list of names is too long to be broadcast, the named
    entries (nearly all rows, many of one popular library) are dealt by path,
    so they do not meet in one task.
    """
    names = ordinal_names.select(F.lower("dll").alias("_dll"), F.col("ordinal").alias("_ord"), F.col("func").alias("_fn"))
    names = names.dropDuplicates(["_dll", "_ord"])
    by_ordinal = F.col("func").isNull() & F.col("ordinal").isNotNull()
    library = F.when(by_ordinal, F.lower("dll")).otherwise(F.col("path"))
    both = import_entries.join(
        names, (library == F.col("_dll")) & (F.when(by_ordinal, F.col("ordinal")) == F.col("_ord")), "left"
    )
    name = F.coalesce(
        F.col("func"), F.col("_fn"), F.when(F.col("ordinal").isNotNull(), F.concat(F.lit("ord"), F.col("ordinal").cast("string")))
    )
    cols = ["path", "dll_pos", "func_pos", "dll", name.alias("name")]
    if keep_ordinal:
        cols.append("ordinal")
    return both.select(*cols)


def normalize_import(import_entries: DataFrame, ordinal_names: DataFrame) -> DataFrame:
    """``token`` = lower-case library (one final .dll/.ocx/.sys dropped) '.' lower-case function."""
    resolved = resolve_ordinals(import_entries, ordinal_names)
    token = F.concat(import_library(F.col("dll")), F.lit("."), F.lower("name"))
    return resolved.select("path", "dll_pos", "func_pos", token.alias("token"))


def import_string(import_entries: DataFrame, ordinal_names: DataFrame) -> DataFrame:
    """Per path: tokens in (dll_pos, func_pos) order joined by ',' with duplicates kept."""
    tokens = normalize_import(import_entries, ordinal_names)
    grouped = tokens.groupBy("path").agg(
        F.array_sort(F.collect_list(F.struct("dll_pos", "func_pos", "token"))).alias("_entries")
    )
    kept = F.filter("_entries", lambda e: e["token"].isNotNull())
    return grouped.select("path", F.array_join(F.transform(kept, lambda e: e["token"]), ",").alias("imports"))


def import_hashes(import_entries: DataFrame, ordinal_names: DataFrame) -> DataFrame:
    """MD5 of the import string of every path with import rows (path, imphash)."""
    strings = import_string(import_entries, ordinal_names)
    return strings.select("path", F.md5(F.encode("imports", "UTF-8")).alias("imphash"))


def import_hash(pe_samples: DataFrame, import_entries: DataFrame, ordinal_names: DataFrame) -> DataFrame:
    """MD5 of the import string of each PE sample; '' when it has no import rows."""
    strings = import_string(import_entries, ordinal_names)
    joined = pe_samples.select("path").join(strings, "path", "left")
    return joined.select(
        "path", F.when(F.col("imports").isNull(), F.lit("")).otherwise(F.md5(F.encode("imports", "UTF-8"))).alias("imphash")
    )


def import_fingerprints(import_entries: DataFrame, ordinal_names: DataFrame) -> DataFrame:
    """Per path: the sorted distinct import tokens and their number."""
    tokens = normalize_import(import_entries, ordinal_names)
    grouped = tokens.groupBy("path").agg(F.array_sort(F.collect_set("token")).alias("tokens"))
    return grouped.select("path", "tokens", F.size("tokens").alias("n_tokens"))


def _ceil_mul(n: Column, t: Fraction) -> Column:
    return F.floor((n * t.numerator + (t.denominator - 1)) / t.denominator)


def _token_sets(fingerprints: DataFrame) -> DataFrame:
    return fingerprints.withColumn("set_id", F.sha2(F.to_json("tokens"), 256))


#: 64-bit numbers that tell for 64 groups of tokens each whether a set holds an odd number of them.
PARITY_LONGS = 4


def candidate_sets(sets: DataFrame, t: Fraction) -> DataFrame:
    """Pairs (set_a < set_b) of token sets that may reach the threshold, and all that do.

    Prefix filtering: with tokens ordered rarest first, two sets reaching the
    threshold share a token among the first |A| - ceil(t|A|) + 1 of each. At
    most (1 - t) / (1 + t) of |A| + |B| tokens are then in one set only, and no
    more groups of tokens than that can be odd in one set only. So most pairs
    that share just a token are left out where they meet, without their tokens.
    """
    exploded = sets.select("set_id", "n_tokens", F.explode("tokens").alias("token"))
    freq = exploded.groupBy("token").agg(F.count(F.lit(1)).alias("df"))
    ranked = exploded.join(freq, "token").select("set_id", "n_tokens", F.struct("df", "token").alias("rank"))
    prefix_len = F.col("n_tokens") - _ceil_mul(F.col("n_tokens"), t) + 1
    odd = [f"odd{i}" for i in range(PARITY_LONGS)]
    bit = F.expr("shiftleft(1L, cast(xxhash64(rank.token) & 63 as int))")
    group = F.pmod(F.shiftright(F.xxhash64("rank.token"), 6), F.lit(PARITY_LONGS))
    parities = [F.bit_xor(F.when(group == i, bit).otherwise(F.lit(0).cast("long"))).alias(c) for i, c in enumerate(odd)]
    prefixes = ranked.groupBy("set_id", "n_tokens").agg(F.array_sort(F.collect_list("rank")).alias("ranks"), *parities)
    prefixes = prefixes.select(
        "set_id", "n_tokens", *odd,
        F.explode(F.transform(F.slice("ranks", 1, prefix_len.cast("int")), lambda r: r["token"])).alias("token"),
    )
    a, b = prefixes.alias("a"), prefixes.alias("b")
    apart = sum((F.bit_count(F.col(f"a.{c}").bitwiseXOR(F.col(f"b.{c}"))) for c in odd), F.lit(0))
    most = (F.col("a.n_tokens") + F.col("b.n_tokens")) * (t.denominator - t.numerator)
    close = apart * (t.denominator + t.numerator) <= most
    return (
        a.join(b, (F.col("a.token") == F.col("b.token")) & (F.col("a.set_id") < F.col("b.set_id")) & close)
        .select(F.col("a.set_id").alias("set_a"), F.col("b.set_id").alias("set_b"))
        .distinct()
    )


def similar_token_sets(fingerprints: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs of distinct token sets (set_a < set_b) with Jaccard >= threshold."""
    t = Fraction(threshold).limit_denominator(1000)
    sets = _token_sets(fingerprints).select("set_id", "tokens", "n_tokens").dropDuplicates(["set_id"])
    cands = candidate_sets(sets, t)
    sa = sets.select(F.col("set_id").alias("set_a"), F.col("tokens").alias("ta"))
    sb = sets.select(F.col("set_id").alias("set_b"), F.col("tokens").alias("tb"))
    pairs = cands.join(sa, "set_a").join(sb, "set_b")
    inter = F.size(F.array_intersect("ta", "tb"))
    union = F.size(F.array_union("ta", "tb"))
    return (
        pairs.withColumn("inter", inter)
        .withColumn("union", union)
        .filter(F.col("inter") * t.denominator >= F.col("union") * t.numerator)
        .select("set_a", "set_b", (F.col("inter") / F.col("union")).alias("jaccard"))
    )


def import_similarity(import_entries: DataFrame, ordinal_names: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs of paths (path_a < path_b) whose import token sets have Jaccard >= threshold."""
    fp = _token_sets(import_fingerprints(import_entries, ordinal_names)).select("path", "set_id", "tokens", "n_tokens")
    set_pairs = similar_token_sets(fp, threshold)
    members = fp.select("path", "set_id")
    ma = members.select(F.col("path").alias("pa"), F.col("set_id").alias("set_a"))
    mb = members.select(F.col("path").alias("pb"), F.col("set_id").alias("set_b"))
    cross = set_pairs.join(ma, "set_a").join(mb, "set_b").select("pa", "pb", "jaccard")
    same = ma.join(mb, (F.col("set_a") == F.col("set_b")) & (F.col("pa") != F.col("pb"))).select(
        "pa", "pb", F.lit(1.0).alias("jaccard")
    )
    both = cross.unionByName(same)
    return both.select(
        F.least("pa", "pb").alias("path_a"), F.greatest("pa", "pb").alias("path_b"), "jaccard"
    ).dropDuplicates(["path_a", "path_b"])


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node id of its component.

    ``nodes(id)``, ``edges(src, dst)``. Each round takes the smallest label
    over a node's neighbours and then jumps to the label of its label, so the
    number of rounds grows with the log of the component diameter. It runs
    until no label changes; lineage is cut with ``checkpoint()`` into the
    session's checkpoint folder every round. The edges in both directions are
    checkpointed once first, so the rounds read them back instead of
    recomputing the plan that found them.
    """
    from ..session import checkpoint_dir

    checkpoint_dir(nodes.sparkSession)
    und = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    und = und.checkpoint()
    labels = nodes.select(F.col("id"), F.col("id").alias("label")).checkpoint()
    while True:
        proposed = und.join(labels, und["src"] == labels["id"]).select(F.col("dst").alias("id"), "label")
        step = labels.unionByName(proposed).groupBy("id").agg(F.min("label").alias("label"))
        hop = step.alias("s").join(step.alias("t"), F.col("s.label") == F.col("t.id"), "left").select(
            F.col("s.id").alias("id"), F.least(F.col("s.label"), F.coalesce(F.col("t.label"), F.col("s.label"))).alias("label")
        )
        new = hop.checkpoint()
        changed = new.alias("n").join(labels.alias("o"), "id").filter(F.col("n.label") != F.col("o.label")).count()
        labels = new
        if changed == 0:
            return labels


def similarity_clusters(import_entries: DataFrame, ordinal_names: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Each PE path with its cluster (smallest path of its component) and the cluster size.

    Identical token sets are one node of the graph; edges join similar sets.
    """
    fp = _token_sets(import_fingerprints(import_entries, ordinal_names)).select("path", "set_id", "tokens", "n_tokens")
    set_nodes = fp.groupBy("set_id").agg(F.min("path").alias("id"), F.count(F.lit(1)).alias("members"))
    set_pairs = similar_token_sets(fp, threshold)
    ids = set_nodes.select("set_id", "id")
    edges = (
        set_pairs.join(ids.withColumnRenamed("set_id", "set_a").withColumnRenamed("id", "src"), "set_a")
        .join(ids.withColumnRenamed("set_id", "set_b").withColumnRenamed("id", "dst"), "set_b")
        .select("src", "dst")
    )
    labels = connected_components(set_nodes.select("id"), edges)
    per_set = set_nodes.join(labels, "id").select("set_id", "label", "members")
    sizes = per_set.groupBy("label").agg(F.sum("members").alias("size"))
    return (
        fp.select("path", "set_id")
        .join(per_set.select("set_id", "label"), "set_id")
        .join(sizes, "label")
        .select("path", F.col("label").alias("cluster"), F.col("size").cast("long"))
    )
