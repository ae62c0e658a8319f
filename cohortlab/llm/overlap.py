"""Benchmark passages in training documents, found with column functions alone.

Winnowing: of the hashes of all five-word sequences in a 13-word window, the
smallest is the window's fingerprint. Equal windows have equal fingerprints, so
joining the documents' fingerprints with the benchmark's misses no shared
window; each hit is then compared word by word. Neighbouring windows mostly
share their fingerprint, which leaves about one in five positions to join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.tables import ROW, free_name, numbered

WINDOW = 13
GRAM = 5
#: Benchmark windows joined by broadcast at a time; more are taken in turns.
BLOCK_WINDOWS = 500_000
#: Documents are taken in parts of so many windows: what a hit carries along is
#: then bounded, however long the text is.
PART_WINDOWS = 500
_BREAK = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _words(text: str = "text") -> Column:
    """Runs of digits, letters and all characters beyond ASCII, in their case."""
    return F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), _BREAK, -1), "")


def _fold(words: Column) -> Column:
    """Words with A-Z in lower case and all other letters as they are."""
    return F.transform(words, lambda w: F.translate(w, _UPPER, _LOWER))


def _hashed(rows: DataFrame) -> DataFrame:
    """Adds hashes of the words and of the five-word sequences to rows with
    words. Hashes fold the case of all letters, which is quicker and only adds
    candidates."""
    rows = rows.withColumn("word_hashes", F.transform("words", lambda w: F.xxhash64(F.lower(w))))
    rest = ", ".join(f"get(word_hashes, i + {j})" for j in range(1, GRAM))
    return rows.withColumn("gram_hashes", F.expr(
        f"slice(transform(word_hashes, (h, i) -> xxhash64(h, {rest})), 1, "
        f"greatest(size(words) - {GRAM - 1}, 0))"))


def _fingerprints() -> Column:
    """The smallest hash of every window, where it first occurs: structs of the
    hash (print) and its place (at). Windows that share both give one."""
    others = ", ".join(f"get(gram_hashes, i + {j})" for j in range(1, WINDOW - GRAM + 1))
    places = (f"transform(slice(gram_hashes, 1, greatest(size(words) - {WINDOW - 1}, 0)), (h, i) -> "
              f"int(i + array_position(array(h, {others}), least(h, {others})) - 1))")
    return F.expr(f"transform(array_distinct({places}), at -> named_struct('print', gram_hashes[at], 'at', at))")


def _parts(rows: DataFrame, key: str) -> DataFrame:
    """The words of texts in parts (first, words), first being the place of a part's
    first word. Each window lies in the part where it starts."""
    cut = rows.select(key, _words().alias("all")).where("size(all) > 0")
    first = F.explode(F.expr(f"sequence(0, greatest(size(all) - {WINDOW}, 0), {PART_WINDOWS})"))
    return cut.select(key, "all", first.alias("first")).select(
        key, "first", F.slice("all", F.col("first") + 1, PART_WINDOWS + WINDOW - 1).alias("words"))


def benchmark_windows(items: DataFrame) -> DataFrame:
    """Every distinct window of the items (item_id, text) with the items that
    hold it, its fingerprint and where in the window that starts. An item of
    fewer words than a window is one window, with a single word's hash as its
    fingerprint; one without words has none."""
    start = F.explode(F.expr(f"sequence(0, greatest(size(words) - {WINDOW}, 0))")).alias("start")
    windows = (_parts(items, "item_id").select("item_id", _fold(F.col("words")).alias("words"))
               .select("item_id", "words", start)
               .select("item_id", F.slice("words", F.col("start") + 1, WINDOW).alias("words"))
               .groupBy("words").agg(F.collect_set(F.col("item_id").cast("string")).alias("items")))
    short = F.size("words") < WINDOW
    hashes = F.when(short, F.col("word_hashes")).otherwise(F.col("gram_hashes"))
    return (_hashed(windows).withColumn("print", F.array_min(hashes))
            .select("print", F.col("words").alias("window"), "items", short.alias("short"),
                    (F.array_position(hashes, F.col("print")) - 1).cast("int").alias("offset")))


def _occurrences(docs: DataFrame, windows: DataFrame, prints: Column) -> DataFrame:
    """Where windows occur, from the fingerprints of the documents and their
    places: each meeting tells the one place where the window can start."""
    start = F.col("at") - F.col("offset")
    same = "transform(slice(words, greatest(at - offset, 0) + 1, size(window)), w -> translate(w, '{}', '{}')) = window"
    return (docs.select("doc_id", "first", "words", F.inline(prints))
            .join(F.broadcast(windows.drop("short")), "print")
            .where(start >= 0).where(same.format(_UPPER, _LOWER))
            .withColumn("start", F.col("first") + start)
            .select("doc_id", "items", F.struct("start", (F.col("start") + F.size("window")).alias("end")).alias("span")))


def benchmark_overlap(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per document: n_words, n_hit (words inside any benchmark window), and the
    ids of the items whose windows occur, as sorted strings.

    Null, empty and wordless texts have no words and no items. Rows that share
    a doc_id are judged apart in n_words and together in the rest."""
    windows = benchmark_windows(items).persist()
    total, short = windows.agg(F.count("*"), F.count_if("short")).first()
    hashed = _hashed(_parts(docs, "doc_id"))
    blocks = -(-total // BLOCK_WINDOWS)
    found = None
    for block in range(blocks):
        part = windows.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block)
        joins = [_occurrences(hashed, part.where("NOT short"), _fingerprints())]
        if short:
            joins.append(_occurrences(hashed, part.where("short"), F.expr(
                "transform(word_hashes, (h, at) -> named_struct('print', h, 'at', at))")))
        for hits in joins:
            found = hits if found is None else found.unionByName(hits)
    sizes = docs.select("doc_id", F.size(_words()).cast("long").alias("n_words"))
    nothing = F.array().cast("array<string>")
    if found is None:
        return sizes.select("*", F.lit(0).cast("long").alias("n_hit"), nothing.alias("items"))
    covered = ("aggregate(array_sort(spans), named_struct('n', 0L, 'to', 0), (a, x) -> "
               "named_struct('n', a.n + greatest(x.end - greatest(x.start, a.to), 0), "
               "'to', greatest(a.to, x.end)), a -> a.n)")
    hits = (found.groupBy("doc_id")
            .agg(F.collect_list("span").alias("spans"), F.collect_set("items").alias("items"))
            .select(F.col("doc_id").alias("_id"), F.expr(covered).alias("n_hit"),
                    F.array_sort(F.array_distinct(F.flatten("items"))).alias("items")))
    return sizes.join(hits, sizes["doc_id"].eqNullSafe(hits["_id"]), "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", nothing).alias("items"))


def is_contaminated() -> Column:
    """At least one word in twenty lies inside a benchmark window."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def remove_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with all their columns. Each row
    is judged by its own text, also if its doc_id is null or repeated."""
    row = free_name(docs, ROW)
    rows = numbered(docs, row)
    bad = benchmark_overlap(rows.select(F.col(row).alias("doc_id"), "text"), items).where(
        is_contaminated()).select(F.col("doc_id").alias(row))
    return rows.join(bad, row, "left_anti").select(docs.columns)
