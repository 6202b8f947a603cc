"""Passages that documents share, found with compact windows over min-hashes."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .hot_keys import join_by_key
from .near_duplicates import blocks, mixed, word_hashes
from .storage import stored
from .words import spaced_words

SHINGLE = 5
#: Fewest words of a passage, and least Jaccard similarity of two passages' shingles.
PASSAGE_WORDS = 50
SIMILARITY = 0.8
LEAST_SHINGLES = PASSAGE_WORDS - SHINGLE + 1
#: Windows are formed over hashes of runs of GRAM words, which rarely agree by chance. A changed word in a
#: passage of 50 leaves two functions in three in agreement, so all FUNCTIONS together miss one in 30 of these
#: passages; equal passages agree under every function.
GRAM, FUNCTIONS = 8, 3
#: Of PASSAGE_WORDS words with one changed, added or missing word, this many in a row are equal.
FRAGMENT = PASSAGE_WORDS // 2
#: Texts with an edited word between them first meet by runs that are STEP - 1 words shorter than a passage. One of
#: these stands for STEP places of the edit, so a fifth of the keys will do. STEP divides FRAGMENT.
STEP = 5
#: What a run has at its edited word: nothing special, a word that others replace, or a word that others lack.
EQUAL, CHANGED, ADDED = range(3)

WINDOWS = T.StructType([T.StructField("keys", T.ArrayType(T.LongType())), T.StructField("places", T.ArrayType(T.IntegerType()))])
RUN = ("start", "offset", "kind")
RUNS = T.StructType([T.StructField("key", T.ArrayType(T.LongType())), *(T.StructField(n, T.ArrayType(T.IntegerType())) for n in RUN)])
SPANS = T.ArrayType(T.StructType([T.StructField(n, T.IntegerType()) for n in ("start", "end", "other_start", "other_end")]))
COMPARED = T.StructType([T.StructField("passages", SPANS), T.StructField("covered", T.ArrayType(T.BooleanType()))])


def shingles(words: np.ndarray, size: int = SHINGLE) -> np.ndarray:
    """A hash of each run of `size` words."""
    words, n = words.astype(np.int64).view(np.uint64), max(0, len(words) - size + 1)
    out = np.zeros(n, dtype=np.uint64)
    for i, factor in enumerate(mixed(np.arange(size, dtype=np.uint64), 1) | np.uint64(1)):
        out += words[i : i + n] * factor
    return mixed(out, 2)


def compact_windows(values: np.ndarray, least: int, starts: np.ndarray) -> np.ndarray:
    """Places of the minima of the runs of `least` values from `starts` on, the first of equal values.

    The minimum of a longer run is also that of each run of `least` values in
    it that holds its place. Neighbouring runs mostly have the same minimum, so
    a few windows (about two for each `least` values) stand for all runs.
    """
    at, size = np.arange(len(values)), 1
    while size < least:
        step = min(size, least - size)
        at = np.where(values[step:] < values[:-step], at[step:], at[:-step])
        values, size = np.minimum(values[step:], values[:-step]), size + step
    return at[starts][np.diff(at[starts], prepend=-1) > 0]


def window_minima(words: np.ndarray, lengths: list[int] | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys and places of the compact windows of texts under each hash function, and how many windows each text has.

    `words` holds the texts one after the other; without `lengths` it is one text.
    """
    sizes = np.array([len(words)] if lengths is None else lengths, dtype=np.int64)
    text, ends, grams = np.repeat(np.arange(len(sizes)), sizes), np.cumsum(sizes), shingles(words, GRAM)
    starts = np.flatnonzero(np.arange(len(text)) + PASSAGE_WORDS <= ends[text])
    keys, places = [], []
    for function in range(FUNCTIONS):
        values = mixed(grams, 100 + function)
        at = compact_windows(values, PASSAGE_WORDS - GRAM + 1, starts)
        keys.append(values[at])
        places.append(at)
    at = np.concatenate(places)
    order = np.argsort(text[at], kind="stable")
    at, keys_by_text = at[order], np.concatenate(keys)[order]
    return keys_by_text.view(np.int64), (at - (ends - sizes)[text[at]]).astype(np.int32), np.bincount(text[at], minlength=len(sizes))


def short_hashes(text: str) -> Column:
    """Hashes of the words of a text column in 32 bits, which take no more room than the text.

    Passages are runs of many equal words, so that two words have one hash by chance does not matter.
    """
    return F.transform(spaced_words(F.col(text)), lambda w: F.hash(w))


@F.pandas_udf(WINDOWS)
def _windows(texts: pd.Series) -> pd.DataFrame:
    keys, places = [], []
    lengths = texts.map(len)
    for block in blocks(lengths):
        found, at, counts = window_minima(np.concatenate(texts.iloc[block].to_list()), lengths.iloc[block].to_list())
        cuts = np.cumsum(counts)[:-1]
        keys += np.split(found, cuts)
        places += np.split(at, cuts)
    return pd.DataFrame({"keys": keys, "places": places})


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values occur in `known`, which is sorted and not empty."""
    return known[np.searchsorted(known, values).clip(max=len(known) - 1)] == values


def _similar_starts(same: np.ndarray) -> np.ndarray:
    """For each end, where the longest run up to it starts of which 8/9 are shared, as in texts of equal length and similarity 0.8."""
    total = np.zeros(len(same) + 1, dtype=np.int64)
    np.cumsum(np.where(same, 1, -8), out=total[1:])
    return np.searchsorted(-np.minimum.accumulate(total), -total)


def _similar_run(same: np.ndarray, starts: np.ndarray, at: int) -> tuple[int, int]:
    """The longest of these runs through `at`, without unshared ends if it is long enough without them."""
    after = starts[at + 1 :]
    end = at + 1 + int(np.where(after <= at, np.arange(at + 1, len(starts)) - after, 0).argmax())
    start = int(starts[end])
    shared = start + np.flatnonzero(same[start:end])
    inner = int(shared[0]), int(shared[-1]) + 1
    return inner if inner[1] - inner[0] >= LEAST_SHINGLES else (start, end)


def _equal_run(same: np.ndarray, starts: np.ndarray, at: int) -> tuple[int, int]:
    """The run of shared shingles through `at`."""
    apart = np.flatnonzero(~same)
    i = int(np.searchsorted(apart, at))
    return int(apart[i - 1]) + 1 if i else 0, int(apart[i]) if i < len(apart) else len(same)


def shared_passages(one: np.ndarray, other: np.ndarray, anchors: list[int] | np.ndarray) -> list[tuple[int, int, int, int]]:
    """Verified passages (start, end, other start, other end; in words) of two texts.

    Anchors are places in the first text whose shingle is in the other one
    too; the passage is looked for at every place where the other text has it.
    """
    both = shingles(np.concatenate([one, other]))
    a, b = both[: max(0, len(one) - SHINGLE + 1)], both[len(one) :]
    in_b = _among(a, np.sort(b))
    starts = _similar_starts(in_b)
    long_ends = np.flatnonzero(np.arange(len(starts)) - starts >= LEAST_SHINGLES)
    # Most texts with a common key share a phrase only: no run that is long enough holds the anchor.
    edges = np.bincount(starts[long_ends], minlength=len(starts)) - np.bincount(long_ends, minlength=len(starts))
    in_run = np.cumsum(edges) > 0
    tries = np.zeros(len(a), dtype=bool)
    tries[anchors] = True
    places = np.flatnonzero(tries & in_b & in_run[:-1]).tolist()
    if not places:
        return []

    # Shingles are numbered, so that a set of them is an array of marks.
    known, numbers = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = numbers[: len(a)], numbers[len(a) :]

    def marks(run: np.ndarray) -> np.ndarray:
        marked = np.zeros(len(known), dtype=bool)
        marked[run] = True
        return marked

    seen: dict[tuple[int, int], tuple[np.ndarray, np.ndarray, np.ndarray, set]] = {}  # runs of a text that repeats itself come up often
    out, done = [], 0
    for i in places:
        if i < done:
            continue  # inside a passage, since each one holds its anchor
        for run in (_similar_run, _equal_run):  # the longest similar passage, or else the longest equal one
            start, end = run(in_b, starts, i)
            if end - start < LEAST_SHINGLES:
                break  # the equal run lies inside the similar one
            if (start, end) not in seen:
                x = marks(a[start:end])
                seen[start, end] = x, x[b], _similar_starts(x[b]), set()
            x, in_a, back, failed = seen[start, end]
            if (run, a[i]) in failed:
                continue
            tried, found = 0, []
            for j in np.flatnonzero(b == a[i]).tolist():
                if j < tried:
                    continue
                begin, stop = run(in_a, back, j)
                tried = stop
                if stop - begin < LEAST_SHINGLES:
                    continue
                y = marks(b[begin:stop])
                if np.count_nonzero(x & y) >= SIMILARITY * np.count_nonzero(x | y):
                    found.append((start, end, begin, stop))
            if found:
                out += [f for k, f in enumerate(found) if k == 0 or f[2:] not in {o[2:] for o in out}]
                done = max(done, end)
                break
            failed.add((run, a[i]))
    return [(s, e + SHINGLE - 1, t, f + SHINGLE - 1) for s, e, t, f in out]


def run_hashes(words: np.ndarray, start: np.ndarray, offset: np.ndarray, kind: np.ndarray, size: int) -> np.ndarray:
    """A hash of the `size` words from each start on, equal for equal runs wherever they start.

    A CHANGED run is hashed without the word at the offset, so runs that differ
    only there have one hash. An ADDED run has one word more, and without it the
    hash of the EQUAL run that is left.
    """
    base = 0x9E3779B97F4A7C15
    powers = lambda factor: np.cumprod(np.r_[np.uint64(1), np.full(len(words) + 1, factor, dtype=np.uint64)])
    sums = np.r_[np.uint64(0), np.cumsum(words.astype(np.int64).view(np.uint64) * powers(base)[: len(words)])]
    inverse, edit = powers(pow(base, -1, 2**64)), start + offset
    left, word, right = sums[edit] - sums[start], sums[edit + 1] - sums[edit], sums[start + size + (kind == ADDED)] - sums[edit + 1]
    changed = (left + right) * inverse[start] + mixed(offset.astype(np.uint64), 201)
    return mixed(np.select([kind == EQUAL, kind == CHANGED], [(left + word + right) * inverse[start], changed], left * inverse[start] + right * inverse[start + 1]), 200)


def _keyed(words: np.ndarray, runs: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """Key, start, offset and kind of those runs (rows of start, offset and kind) that lie inside the text and hold their edit."""
    start, offset, kind = runs.astype(np.int64).T
    inside = (start >= 0) & (start + size + (kind == ADDED) <= len(words)) & (offset < size + (kind == ADDED))
    start, offset, kind = start[inside], offset[inside], kind[inside]
    return run_hashes(words, start, offset, kind, size).view(np.int64), *(c.astype(np.int32) for c in (start, offset, kind))


def _equal(starts: np.ndarray) -> np.ndarray:
    return np.stack([starts, np.zeros_like(starts), np.full_like(starts, EQUAL)], axis=1)


def edited_runs(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Shorter runs that hold a fragment and an edited word before or after it: start, offset of the edit and kind.

    The edit is at every STEP-th place only. Each run of PASSAGE_WORDS words
    with this edit holds one of these runs, which are STEP - 1 words shorter.
    """
    out = []
    for kind in (CHANGED, ADDED):
        size = PASSAGE_WORDS - STEP + 1 + (kind == ADDED)
        for edits, offsets in ((before, np.arange(0, size - FRAGMENT, STEP)), (after, np.arange(FRAGMENT, size, STEP))):
            offset, edit = np.tile(offsets, len(edits)), np.repeat(edits, len(offsets))
            out.append(np.stack([edit - offset, offset, np.full_like(edit, kind)], axis=1))
    return np.concatenate(out)


def whole_runs(shorter: np.ndarray) -> np.ndarray:
    """All runs of PASSAGE_WORDS words that hold one of the shorter runs, with the same edit."""
    earlier = np.tile(np.arange(STEP), len(shorter))
    start, offset, kind = np.repeat(shorter, STEP, axis=0).T
    return np.unique(np.stack([start - earlier, np.where(kind == EQUAL, 0, offset + earlier), kind], axis=1), axis=0)


def _around(size: int):
    """A function for all runs of `size` words in passages of PASSAGE_WORDS words that hold the GRAM words at one of the places."""

    @F.pandas_udf(RUNS)
    def runs(texts: pd.Series, places: pd.Series) -> pd.DataFrame:
        around = np.arange(GRAM - PASSAGE_WORDS, PASSAGE_WORDS - size + 1)
        return pd.DataFrame([_keyed(w, _equal(np.unique(at[:, None] + around)), size) for w, at in zip(texts, places, strict=True)], columns=RUNS.names)

    return runs


@F.pandas_udf(RUNS)
def _edited(texts: pd.Series, starts: pd.Series, holders: pd.Series) -> pd.DataFrame:
    """Shorter runs edited where a shared fragment ends: where the fragment one word further on has other holders."""
    out = []
    for words, at, held in zip(texts, starts, holders, strict=True):
        of = np.zeros(len(words) + 2, dtype=np.int64)  # by start + 1; no fragment has the holders 0
        of[at + 1] = held
        before, after = at[of[at] != held] - 1, at[of[at + 2] != held] + FRAGMENT
        out.append(_keyed(words, edited_runs(before[before >= 0], after[after < len(words)]), PASSAGE_WORDS - STEP + 1))
    return pd.DataFrame(out, columns=RUNS.names)


@F.pandas_udf(RUNS)
def _whole(texts: pd.Series, starts: pd.Series, offsets: pd.Series, kinds: pd.Series) -> pd.DataFrame:
    """All runs of PASSAGE_WORDS words that hold one of the shorter runs."""
    columns = zip(texts, starts, offsets, kinds, strict=True)
    return pd.DataFrame([_keyed(words, whole_runs(np.stack(run, axis=1)), PASSAGE_WORDS) for words, *run in columns], columns=RUNS.names)


@F.pandas_udf(COMPARED)
def _compared(left: pd.Series, right: pd.Series, places: pd.Series) -> pd.DataFrame:
    names, out = ("start", "end", "other_start", "other_end"), []
    for one, other, at in zip(left, right, places, strict=True):
        passages, covered = shared_passages(one, other, at), np.zeros(len(at), dtype=bool)
        for s, e, _, _ in passages:
            covered |= (s <= at) & (at < e)
        out.append(([dict(zip(names, p, strict=True)) for p in passages], covered))
    return pd.DataFrame(out, columns=COMPARED.names)


def _meetings(windows: DataFrame, *anchor: str | Column, gather=F.collect_list) -> DataFrame:
    """Each text with the least text that has a common key, not as an ADDED run: node, leader, and the columns `anchor` of the keys as `anchors`.

    Where equal texts may each bring their keys, `gather` is collect_set.
    """
    leader = F.min(F.when(F.col("kind") != ADDED, F.col("node"))).alias("leader")
    leaders = windows.groupBy("key").agg(leader, F.min("node").alias("least"), F.max("node").alias("last"), F.count(F.lit(1)).alias("members"))
    met = join_by_key(windows, leaders.filter("least <> last and leader is not null").drop("least", "last"), "leaders").filter("node <> leader")
    return stored(met.groupBy("node", "leader").agg(gather(F.struct(*anchor)).alias("anchors")), "pairs")


def _verified(pairs: DataFrame, whole: DataFrame) -> DataFrame:
    """The pairs with their verified passages, and which anchors these cover."""
    right = whole.select(F.col("node").alias("leader"), F.col("words").alias("right"))
    texts = pairs.join(whole.withColumnRenamed("words", "left"), "node").join(right, "leader")
    return stored(texts.select("node", "leader", "anchors", _compared("left", "right", F.col("anchors.at")).alias("c")), "passages")


def _missed(verified: DataFrame, *anchor: str) -> DataFrame:
    """The anchors of keys under which some text has no passage with the leader: node, and the columns `anchor`.

    All texts of such a key are kept, since any of them may be the partner.
    """
    fields = [F.col(f"anchors.{n}").alias(n) for n in ("key", *anchor)]
    tried = verified.select("node", F.inline(F.arrays_zip(*fields, F.col("c.covered").alias("covered"))))
    keys = tried.groupBy("key").agg(F.bool_and("covered").alias("done"), F.min("node").alias("least"), F.max("node").alias("last"), F.count(F.lit(1)).alias("members"))
    return join_by_key(tried, keys.filter("least <> last and not done").select("key", "members"), "missed").select("node", *anchor)


def _keys(runs: Column) -> Column:
    return F.inline(F.arrays_zip(*(runs[n].alias(n) for n in RUNS.names)))


def _shorter_runs(places: DataFrame) -> DataFrame:
    """Keys under which texts with a common passage around the places meet: node, key, start, offset, kind.

    `places` has node, words and places. Equal runs have one key, and so have
    runs with one changed, added or missing word. Such runs have a fragment of
    FRAGMENT words in common that ends at the edit, so only the ends of
    fragments that several texts hold are edited.
    """
    around = lambda size: places.select("node", _around(size)("words", "places").alias("w")).select("node", _keys(F.col("w")))
    fragments = stored(around(FRAGMENT).select("node", "key", "start"), "fragments")
    holders = F.xxhash64(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node"))).alias("holders")
    held = fragments.groupBy("key").agg(holders, F.min("node").alias("least"), F.max("node").alias("last"), F.count(F.lit(1)).alias("members"))
    shared = join_by_key(fragments, held.filter("least <> last").select("key", "holders", "members"), "holders")
    ends = shared.groupBy("node").agg(F.collect_list(F.struct("start", "holders")).alias("f")).join(places.select("node", "words"), "node")
    edited = ends.select("node", _edited("words", F.col("f.start"), F.col("f.holders")).alias("w"))
    return stored(around(PASSAGE_WORDS - STEP + 1).unionByName(edited.select("node", _keys(F.col("w")))), "runs")


def _passages(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """Verified passages between different texts: node, leader, start, end, other_start, other_end.

    Texts with a common window key are compared with the least of them. Where
    that one shares the key but no passage, the others meet again by slightly
    shorter runs around the place, equal or with one edited word, and where
    this leader has no passage either, by the runs of PASSAGE_WORDS words that
    hold the shorter one. Texts with such a run in common share a passage, so
    none of these is left after this last turn.
    """
    inline = lambda w: F.inline(F.arrays_zip(F.col(f"{w}.keys").alias("key"), F.col(f"{w}.places").alias("at")))
    windows = stored(texts.select("node", _windows(word_hashes("text")).alias("w")).select("node", inline("w")), "windows")
    pairs = _meetings(windows.withColumn("kind", F.lit(EQUAL)), "key", "at", gather=F.collect_set)
    # One document stands for all with an equal text.
    needed = pairs.select(F.explode(F.array("node", "leader")).alias("of")).distinct().join(nodes.select(F.col("node").alias("of"), "least"), "of")
    same = (F.col("node") == F.col("of")) & F.col("doc_id").eqNullSafe(F.col("least"))
    whole = stored(texts.join(needed, same, "left_semi").dropDuplicates(["node", "doc_id"]).select("node", short_hashes("text").alias("words")), "texts")
    first = _verified(pairs, whole)

    places = stored(_missed(first, "at").groupBy("node").agg(F.collect_set("at").alias("places")).join(whole, "node"), "places")
    # A place beside the edit where the runs agree.
    at = F.when((F.col("kind") != EQUAL) & (F.col("offset") < SHINGLE), F.col("start") + F.col("offset") + 1).otherwise(F.col("start")).alias("at")
    second = _verified(_meetings(_shorter_runs(places), "key", at, *RUN), whole)

    left = _missed(second, *RUN).groupBy("node").agg(F.collect_set(F.struct(*RUN)).alias("r")).join(whole, "node")
    runs = left.select("node", _whole("words", *(F.col(f"r.{n}") for n in RUN)).alias("w")).select("node", _keys(F.col("w")))
    third = _verified(_meetings(stored(runs, "whole_runs"), at), whole)
    found = lambda verified: verified.select("node", "leader", F.inline("c.passages"))
    return found(first).unionByName(found(second)).unionByName(found(third))


def repeated_passages(documents: DataFrame) -> DataFrame:
    """Documents that share passages with others: doc_id and `passages` (start, end, other_doc_id).

    A passage has PASSAGE_WORDS words or more; start and end count words, end
    is exclusive. Each passage names one partner or a few, not all, so a passage
    that is in most documents costs one comparison per document.
    Equal texts share all their words. NULL, empty and short texts have no
    passages; repeated rows with one doc_id count as one document; an empty
    table gives an empty result.
    """
    texts = documents.select("doc_id", F.xxhash64("text").alias("node"), "text").filter(F.col("text").isNotNull())
    nodes = texts.groupBy("node").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"))
    nodes = stored(nodes, "nodes")
    found = _passages(texts, nodes)

    back = found.groupBy(F.col("leader").alias("node"), F.col("other_start").alias("start"), F.col("other_end").alias("end")).agg(F.min("node").alias("other"))
    spans = found.select("node", "start", "end", F.col("leader").alias("other")).unionByName(back, allowMissingColumns=True)
    partners = nodes.select(F.col("node").alias("other"), F.col("least").alias("other_doc_id"))
    spans = spans.join(partners, "other").groupBy("node").agg(F.collect_set(F.struct("start", "end", "other_doc_id")).alias("shared"))

    counted = texts.select("doc_id", "node", F.size(F.split("text", r"[\x20\x09-\x0D]+")).alias("n_words")).distinct()
    copied = (F.col("least") < F.col("most")) & (F.col("n_words") >= PASSAGE_WORDS)
    twin = F.when(F.col("doc_id") == F.col("least"), F.col("most")).otherwise(F.col("least"))
    whole_text = F.struct(F.lit(0).alias("start"), F.col("n_words").alias("end"), twin.alias("other_doc_id"))
    joined = counted.join(nodes, "node").join(spans, "node", "left")
    passages = F.concat(F.coalesce("shared", F.array().cast(spans.schema["shared"].dataType)), F.when(copied, F.array(whole_text)).otherwise(F.array().cast(spans.schema["shared"].dataType)))
    return joined.select("doc_id", F.array_sort(passages).alias("passages")).filter(F.size("passages") > 0)
