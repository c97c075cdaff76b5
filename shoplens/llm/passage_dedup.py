"""Passages that repeat across documents, found by MinHash bands.

A repeated passage often stands in the middle of other text, so a paragraph here
is the ``PARAGRAPH`` words that follow the start of a sentence or line, or the
shingle with the least hash nearby, however the text is wrapped.  So two documents that share
``SHARED`` words in a row always have an equal paragraph in them.  Longer lines and
blocks of lines are paragraphs as a whole, too, so that a copy with a changed word
in its middle is found.  The five-word shingles of a paragraph are reduced to
minimum hashes, and bands of these bring similar paragraphs together.  Within a band, equal paragraphs stand next to each
other in sorted order, as one run; the first document of a run keeps the text.
All distinct paragraphs of a band are compared with each other by the exact
Jaccard similarity of their shingles.  The documents that share passages are then
gathered into components.

Copies are one paragraph from the start, so no group of them is ever held in
memory.  Large bands are compared part by part, in tasks of bounded size, which
return at most one row a paragraph and not one a pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string

from shoplens.llm.components import connected_components, joined_rows
from shoplens.llm.rows import cut_lineage, release_shuffles

PARAGRAPH = 32
#: Words in a row that two documents cannot share without sharing a paragraph.
SHARED = 50
#: Equal words that can remain on each side of the equal paragraphs of two documents, and one more.
REACH = SHARED - PARAGRAPH
SHINGLE = 5
SIMILAR = 0.8
#: Hashes in a band.  Two paragraphs of similarity s share a band of two with chance s * s.
BAND_ROWS = 2
#: Least chance that two paragraphs of similarity ``SIMILAR`` meet in some band.
RECALL = 0.95
#: Shingles of one band that a task compares with as many others, about.
CELL = 1 << 14
#: Sets times distinct shingles up to which all sets of a task are compared in one matrix product.
SMALL = 1 << 17
#: A span is its first word, shifted by 32 bits, and its end.
END = (1 << 32) - 1
#: Bytes of text that are worked on at once, about.
BLOCK = 1 << 21
MIXERS = np.random.default_rng(11).integers(1 << 62, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
CODES = np.random.default_rng(12).integers(0, 1 << 63, 256, dtype=np.uint64)
FACTOR = MIXERS[-2]
INVERSE = np.uint64(pow(int(FACTOR), -1, 1 << 64))
IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def bands_needed(similar: float = SIMILAR, rows: int = BAND_ROWS, recall: float = RECALL) -> int:
    """The fewest bands that reach ``recall`` for paragraphs of similarity ``similar``."""
    return int(np.ceil(np.log(1 - recall) / np.log(1 - similar**rows)))


def least_within(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` values in a row."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = np.minimum(values[:-step], values[step:])
        reach += step
    return values


def slice_hashes(symbols: np.ndarray, begins: np.ndarray, ends: np.ndarray, codes: np.ndarray | None = None) -> np.ndarray:
    """A hash of each of the slices ``symbols[begins[i]:ends[i]]``, which follow each other and have an element behind.

    A slice is a polynomial of its symbols (or of their ``codes``), so all slices
    of a block of ``BLOCK`` symbols are summed at once.
    """
    found = np.zeros(len(begins), np.uint64)
    cuts = np.unique(np.append(np.searchsorted(begins, np.arange(0, len(symbols), BLOCK)), len(begins)))
    for first, last in zip(cuts[:-1], cuts[1:]):
        low, high = begins[first], ends[last - 1] + 1
        part = symbols[low:high] if codes is None else codes[symbols[low:high]]
        bounds = np.stack([begins[first:last], ends[first:last]], axis=1).ravel() - low
        sums = np.add.reduceat(part * np.cumprod(np.full(high - low, FACTOR)), bounds)[::2]
        found[first:last] = sums * np.cumprod(np.full(high - low, INVERSE))[bounds[::2]]
    found = (found ^ (found >> np.uint64(32))) * MIXERS[-1]
    return found ^ (found >> np.uint64(29))


class Words:
    """The words of several texts in a row, as hashes; A-Z count as lower case.

    The words of text ``i`` are those from ``bounds[i]`` to ``bounds[i + 1]``.
    """

    def __init__(self, texts: list[str | None]) -> None:
        encoded = [(text or "").encode() for text in texts]
        # An empty line between texts keeps lines and blocks of lines within one text.
        self.signs = np.frombuffer(b"\n" + b"\n\n".join(encoded).lower() + b"\n\n", np.uint8)
        edges = np.flatnonzero(np.diff(IS_SPACE[self.signs])) + 1
        self.begins = edges[::2]
        self.hashes = slice_hashes(self.signs, self.begins, edges[1::2], CODES)
        offsets = np.cumsum([1] + [len(text) + 2 for text in encoded])
        self.bounds = np.searchsorted(self.begins, offsets)

    def shingles(self) -> np.ndarray:
        """A hash of the ``SHINGLE`` words from each word on; the last ones of a text reach into the next."""
        padded = np.append(self.hashes, np.zeros(SHINGLE - 1, np.uint64))
        mixed = sum(padded[k : k + len(self.hashes)] * MIXERS[k] for k in range(SHINGLE))
        return (mixed ^ (mixed >> np.uint64(32))) * MIXERS[SHINGLE]

    def whole_paragraphs(self) -> tuple[np.ndarray, np.ndarray]:
        """First and end word of each paragraph of over ``PARAGRAPH`` words.

        A line of so many words is a paragraph; shorter ones belong together up to a blank line.
        """
        at = np.searchsorted(self.begins, np.flatnonzero(self.signs == ord("\n")))
        lengths = np.diff(at)
        alone = (lengths > PARAGRAPH) | (lengths == 0)
        starts = at[:-1][alone | np.concatenate([[True], alone[:-1]])]
        ends = np.append(starts[1:], len(self.begins))
        is_long = ends - starts > PARAGRAPH
        return starts[is_long], ends[is_long]

    def paragraph_starts(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Words with which a paragraph of ``PARAGRAPH`` words starts, and whether they open a sentence or line."""
        size = len(self.begins)
        fits = np.arange(size) + PARAGRAPH <= np.repeat(self.bounds[1:], np.diff(self.bounds))
        closing = np.flatnonzero((self.signs == ord(".")) | (self.signs == ord("?")) | (self.signs == ord("\n")))
        opens = np.zeros(size + 1, bool)
        opens[np.searchsorted(self.begins, closing, "right")] = True
        opens = opens[:size] & fits
        starts = opens
        if size >= REACH:
            # A word is a start if it has the least rank of some window around it, wherever lines and sentences begin.
            rank = np.where(fits, np.maximum(shingles, np.uint64(1)), np.uint64(0))
            around = np.pad(least_within(rank, REACH), REACH - 1)
            starts = opens | (fits & (rank == ~least_within(~around, REACH)))
        starts = np.flatnonzero(starts)
        return starts, opens[starts]


def text_slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """``batch`` in parts that hold about ``BLOCK`` bytes of ``text`` each."""
    sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // BLOCK)) + 1
    for first, last in zip([0, *cuts], [*cuts, batch.num_rows]):
        if last > first:
            yield batch.slice(first, last - first)


def band_keys(shingles: np.ndarray, starts: np.ndarray, ends: np.ndarray, bands: int) -> np.ndarray:
    """One key per paragraph and band; paragraphs that agree on all hashes of a band share its key."""
    keys = np.zeros((len(starts), bands), np.uint64)
    if not len(starts):
        return keys
    bounds = np.stack([starts, ends - SHINGLE + 1], axis=1).ravel()
    for k in range(bands * BAND_ROWS):
        mixed = np.append(shingles * MIXERS[k], np.uint64(0))
        least = np.minimum.reduceat(mixed, bounds)[::2]
        keys[:, k // BAND_ROWS] = (keys[:, k // BAND_ROWS] ^ least) * MIXERS[-1 - k // BAND_ROWS]
    return keys


def _looped(text: np.ndarray, content: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last row of each stretch of a text that says one paragraph over and over.

    A text in a loop would else bring in the same paragraph at every sentence.
    """
    order = np.lexsort((starts, content))
    new = (np.diff(content[order]) != 0) | (np.diff(starts[order]) > PARAGRAPH) | (np.diff(text[order]) != 0)
    first, last = order[np.concatenate([[True], new])], order[np.concatenate([new, [True]])]
    by_start = np.argsort(first)
    return first[by_start], last[by_start]


def _paragraph_rows(bands: int):
    def rows(doc_ids: np.ndarray, words: Words) -> list[np.ndarray]:
        shingles = words.shingles()
        starts, opens = words.paragraph_starts(shingles)
        # A paragraph's content is that of shingles that cover it.
        covering = [*range(0, PARAGRAPH - SHINGLE, SHINGLE), PARAGRAPH - SHINGLE]
        content = sum((shingles[starts + at] * MIXERS[k] for k, at in enumerate(covering)), np.zeros(len(starts), np.uint64))
        ends = starts + PARAGRAPH
        if len(starts):
            first, last = _looped(np.searchsorted(words.bounds, starts, "right"), content, starts)
            content, opens, starts, ends = content[first], opens[first], starts[first], ends[last]
        similar = band_keys(shingles, starts[opens], starts[opens] + PARAGRAPH, bands)
        begin, end = words.whole_paragraphs()
        # Whole paragraphs meet each other only, and not the windows at their own start.
        whole = band_keys(shingles, begin, end, bands) ^ MIXERS[0]
        content = np.concatenate([content, slice_hashes(np.append(words.hashes, np.uint64(0)), begin, end)]).view(np.int64)
        starts, ends = np.concatenate([starts, begin]), np.concatenate([ends, end])
        text = np.searchsorted(words.bounds, starts, "right") - 1
        span = (starts - words.bounds[text] << 32) + ends - words.bounds[text]
        banded = np.concatenate([np.flatnonzero(opens), np.arange(len(opens), len(span))]).repeat(bands)
        # Every paragraph has its content as a key, for equal ones; these rows have content 0.
        keys = np.concatenate([content, np.concatenate([similar, whole]).ravel().view(np.int64)])
        row = np.concatenate([np.arange(len(span)), banded])
        return [keys, np.concatenate([np.zeros(len(span), np.int64), content[banded]]), doc_ids[text[row]], span[row]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.filter(batch.column("doc_id").is_valid())):
                found = rows(part.column("doc_id").to_numpy(), Words(part.column("text").to_pylist()))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], names=["key", "content", "doc_id", "span"])

    return run


def _at_spans(docs: DataFrame, spans: DataFrame, values: Callable[[Words], Callable[[int, int, int], tuple]], schema: str) -> DataFrame:
    """``doc_id, span`` and what ``values`` gives for each of ``spans``, once each.

    ``values`` takes some texts and returns a function of a text's number and the
    first and end word of a span among all words.
    """
    wanted = spans.groupBy("doc_id").agg(F.collect_set("span").alias("spans")).withColumnRenamed("doc_id", "wanted_id")
    texts = docs.select("doc_id", "text").join(wanted, F.col("doc_id") == F.col("wanted_id")).select("doc_id", "text", "spans")
    arrow = to_arrow_schema(_parse_datatype_string(f"doc_id long, span long, {schema}"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in text_slices(batch)):
            words = Words(part.column("text").to_pylist())
            value, out = values(words), []
            for i, (doc_id, spans) in enumerate(zip(part.column("doc_id").to_pylist(), part.column("spans").to_pylist())):
                low, high = words.bounds[i], words.bounds[i + 1]
                # Of rows that repeat an id with another text, a span may lie behind the end.
                out += [(doc_id, s, *value(i, low + (s >> 32), low + (s & END))) for s in spans if low + (s & END) <= high]
            columns = list(zip(*out)) or [()] * len(arrow)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

    return texts.mapInArrow(run, f"doc_id long, span long, {schema}").dropDuplicates(["doc_id", "span"])


def _shingle_sets(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """The distinct shingles of each of ``spans`` (``doc_id, span``): ``doc_id, span, shingles``."""

    def values(words: Words):
        shingles = words.shingles().view(np.int64).astype(np.int32)
        return lambda text, start, end: (np.unique(shingles[start : end - SHINGLE + 1]),)

    return _at_spans(docs, spans, values, "shingles array<int>")


def similar_sets(values: np.ndarray, bounds: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compare every set marked in ``left`` with every set marked in ``right``.

    Set ``i`` holds ``values[bounds[i]:bounds[i + 1]]``.  Returns, for each set,
    the first one similar to it (itself if none comes before), and the first one
    that steps between similar sets lead to.
    """
    sizes = np.diff(bounds)
    first, group = np.arange(len(sizes)), np.arange(len(sizes))
    distinct, numbers = np.unique(values, return_inverse=True)
    if len(sizes) * len(distinct) <= SMALL:
        holds = np.zeros((len(sizes), len(distinct)), np.float32)
        holds[np.repeat(first, sizes), numbers] = 1
        common = holds @ holds.T
        meet = (left[:, None] & right) | (right[:, None] & left)
        near = meet & (common >= SIMILAR * (sizes[:, None] + sizes - common))
        np.fill_diagonal(near, True)
        return near.argmax(axis=1), joined_rows(group, *np.nonzero(near))
    held = np.zeros(len(numbers), np.int32)
    for i in np.flatnonzero(left):
        own = numbers[bounds[i] : bounds[i + 1]]
        held[own] = 1
        common = np.add.reduceat(held[numbers], bounds[:-1])
        held[own] = 0
        near = np.flatnonzero(right & (common >= SIMILAR * (sizes[i] + sizes - common)))
        if len(near):
            first[i] = min(first[i], near[0])
            first[near] = np.minimum(first[near], i)
            joined = group[[i, *near]]
            if (joined != joined[0]).any():
                group[np.isin(group, joined)] = joined.min()
    return first, group


def _compare_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, high, members in zip(batch[0].to_pylist(), batch[1].to_pylist(), batch[2]):
            part, doc_id, span = (members.values.field(k).to_numpy() for k in range(3))
            shingles = members.values.field(3)
            bounds = shingles.offsets.to_numpy().astype(np.int64)
            values = shingles.values.to_numpy()[bounds[0] : bounds[-1]]
            first, group = similar_sets(values, bounds - bounds[0], part == low, part == high)
            moved = np.flatnonzero((first != np.arange(len(first))) | (group != np.arange(len(first))))
            columns = [doc_id[moved], span[moved], doc_id[first[moved]], span[first[moved]], doc_id[group[moved]]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["doc_id", "span", "other_id", "other_span", "linked_id"])


def similar_paragraphs(docs: DataFrame, banded: DataFrame) -> DataFrame:
    """Compare all paragraphs of each band: ``doc_id, span, other_id, other_span, linked_id``.

    ``banded`` (``key, content, doc_id, span``) has one row for each band and
    distinct content.  ``other_id`` is the smallest document of the band with a
    paragraph similar to this one, and ``linked_id`` one that similar paragraphs
    lead to.  A band with many shingles is divided into parts, and each part
    meets each other in a task of its own.
    """
    sets = cut_lineage(_shingle_sets(docs, banded.select("doc_id", "span").distinct()))
    sized = sets.select("doc_id", "span", F.size("shingles").alias("size"))
    parts = banded.join(sized, ["doc_id", "span"]).groupBy("key").agg(F.ceil(F.sum("size") / CELL).alias("parts"))
    part = F.pmod(F.xxhash64("content"), F.col("parts"))
    cells = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda k: F.struct(F.least("part", k).alias("low"), F.greatest("part", k).alias("high")))
    return (
        banded.join(parts, "key")
        .withColumn("part", part)
        .withColumn("cell", F.explode(cells))
        .join(sets, ["doc_id", "span"])
        .groupBy("key", "cell")
        .agg(F.array_sort(F.collect_list(F.struct("doc_id", "span", "part", "shingles"))).alias("members"))
        .select("cell.low", "cell.high", F.transform("members", lambda m: F.struct(m.part.alias("part"), m.doc_id.alias("doc_id"), m.span.alias("span"), m.shingles.alias("shingles"))).alias("members"))
        .mapInArrow(_compare_cells, "doc_id long, span long, other_id long, other_span long, linked_id long")
    )


def _shared_rows(docs: DataFrame) -> DataFrame:
    """Paragraphs that a document copies, and distinct ones that share a band with others.

    Returns ``key, content, doc_id, span, is_copy, first``, where ``first`` is the
    first place of an equal paragraph.
    """
    rows = docs.select("doc_id", "text").mapInArrow(
        _paragraph_rows(bands_needed()), "key long, content long, doc_id long, span long"
    )
    run = Window.partitionBy("key", "content").orderBy("doc_id", "span")
    band = Window.partitionBy("key")
    marked = (
        rows.repartition("key")
        .withColumn("first", F.first(F.struct("doc_id", "span")).over(run))
        .withColumn("is_shared", F.min("first.doc_id").over(band) != F.max("first.doc_id").over(band))
    )
    copied = (F.col("content") == 0) & (F.col("doc_id") != F.col("first.doc_id"))
    leads = (F.col("content") != 0) & F.col("is_shared") & (F.struct("doc_id", "span") == F.col("first"))
    return cut_lineage(marked.where(copied | leads).select("key", "content", "doc_id", "span", copied.alias("is_copy"), "first"))


def _copied_paragraphs(found: DataFrame, similar: DataFrame) -> DataFrame:
    """Every paragraph that is equal or similar to an earlier document's, with the first of those."""
    return cut_lineage(
        found.where("is_copy")
        .select("doc_id", "span", F.struct(F.col("first.doc_id").alias("id"), F.col("first.span").alias("span")).alias("kept"))
        .union(similar.where("other_id < doc_id").select("doc_id", "span", F.struct(F.col("other_id").alias("id"), F.col("other_span").alias("span"))))
        .groupBy("doc_id", "span")
        .agg(F.min("kept").alias("kept"))
        .select("doc_id", "span", F.shiftright("span", 32).alias("start"), F.col("span").bitwiseAND(F.lit(END)).alias("end"), F.col("kept.id").alias("kept_id"), F.col("kept.span").alias("kept_span"))
    )


def repeated_paragraphs(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Paragraphs that an earlier document has too, and links between documents that share some.

    The first table holds ``doc_id, start, end, kept_id``.  ``start`` counts
    words from 0; ``end`` is not included, and lies behind the last round where the
    paragraph goes on in a loop.  ``kept_id`` is a document with a smaller id that
    holds an equal or similar paragraph.  The second holds two ids a row.
    """
    found = _shared_rows(docs)
    release_shuffles(docs.sparkSession)
    similar = cut_lineage(similar_paragraphs(docs, found.where("not is_copy").select("key", "content", "doc_id", "span").distinct()))
    release_shuffles(docs.sparkSession)
    paragraphs = _copied_paragraphs(found, similar)
    return extended(docs, paragraphs), paragraphs.select("doc_id", "kept_id").union(similar.select("doc_id", "linked_id")).distinct()


def _numbered(spans: DataFrame) -> DataFrame:
    """Add ``passage``, which is equal for spans that touch or overlap and that one other document keeps."""
    in_text = Window.partitionBy("doc_id", "kept_id").orderBy("start", "end")
    reached = F.max("end").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("start") > reached, F.lit(False)).cast("int")
    return spans.withColumn("apart", apart).withColumn("passage", F.sum("apart").over(in_text)).drop("apart")


def _words_around(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Hashes of the ``REACH`` words before (nearest first) and after each of ``spans`` (``doc_id, span``)."""

    def values(words: Words):
        hashes, bounds = words.hashes.view(np.int64), words.bounds
        return lambda text, start, end: (hashes[max(bounds[text], start - REACH) : start][::-1], hashes[end : min(bounds[text + 1], end + REACH)])

    return _at_spans(docs, spans, values, "before array<long>, after array<long>")


def extended(docs: DataFrame, paragraphs: DataFrame) -> DataFrame:
    """Let ``paragraphs`` reach as far as the words around them equal those of the kept document.

    Equal text that goes on for ``REACH`` words has a paragraph of its own there,
    so no more words are compared, and only at the ends of a passage.
    """
    whole = Window.partitionBy("doc_id", "kept_id", "passage")
    is_outer = (F.col("start") - F.min("start").over(whole) < REACH) | (F.max("end").over(whole) - F.col("end") < REACH)
    marked = cut_lineage(_numbered(paragraphs).withColumn("is_outer", is_outer))
    outer = marked.where("is_outer")
    around = cut_lineage(_words_around(docs, outer.select("doc_id", "span").union(outer.select("kept_id", "kept_span"))))
    release_shuffles(docs.sparkSession)
    kept = around.toDF("kept_id", "kept_span", "kept_before", "kept_after")

    def equal(side: str) -> Column:
        same = F.zip_with(side, f"kept_{side}", lambda a, b: F.coalesce(a == b, F.lit(False)))
        differs = F.array_position(same, False)
        return F.when(differs > 0, differs - 1).otherwise(F.size(same))

    longer = outer.join(around, ["doc_id", "span"]).join(kept, ["kept_id", "kept_span"])
    longer = longer.select("doc_id", (F.col("start") - equal("before")).alias("start"), (F.col("end") + equal("after")).alias("end"), "kept_id")
    return marked.where("not is_outer").select("doc_id", "start", "end", "kept_id").union(longer)


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages to cut, so that only the first document with a passage keeps it.

    ``docs`` holds ``doc_id, text``; other columns are ignored.  Returns one row
    per document, passage and document that keeps it: ``doc_id, first_word,
    end_word`` (from 0, end not included), ``kept_id`` (a document with a smaller
    id that has the passage) and ``component_id`` (the smallest id that shared
    passages lead to).  Passages from different documents may overlap.
    Documents that repeat nothing have no row; nor do null and short texts, rows
    without an id, and repeats within one document.  Rows that repeat an id are
    read as one document.
    """
    paragraphs, links = repeated_paragraphs(docs)
    components = connected_components(links)
    return (
        _numbered(paragraphs)
        .groupBy("doc_id", "kept_id", "passage")
        .agg(F.min("start").cast("int").alias("first_word"), F.max("end").cast("int").alias("end_word"))
        .join(components.withColumnRenamed("node", "doc_id"), "doc_id")
        .select("doc_id", "first_word", "end_word", "kept_id", F.col("component").alias("component_id"))
    )


def cut_words(text: str, spans: list[tuple[int, int]] | None) -> str:
    """``text`` without the words in ``spans`` and the white space after them."""
    if not spans:
        return text
    data = text.encode()
    is_space = np.isin(np.frombuffer(data, np.uint8), np.frombuffer(b" \t\n\v\f\r", np.uint8))
    begins = np.flatnonzero(~is_space & np.concatenate([[True], is_space[:-1]]))
    kept, at = [], 0
    for first, end in sorted(spans):
        kept.append(data[at : begins[first]])
        at = max(at, begins[end] if end < len(begins) else len(data))
    return b"".join([*kept, data[at:]]).decode()


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with the passages of ``repeated_passages`` cut from ``text``; all rows and columns stay.

    A column ``n_chars`` is brought up to date where a text changes.
    """
    spans = repeated_passages(docs).groupBy("doc_id").agg(F.collect_list(F.struct("first_word", "end_word")).alias("spans"))
    cut = F.udf(cut_words, "string", useArrow=True)
    marked = docs.join(spans.withColumnRenamed("doc_id", "cut_id"), F.col("doc_id") == F.col("cut_id"), "left")
    changed = F.col("spans").isNotNull()
    values = {"text": F.when(changed, cut("text", "spans")).otherwise(F.col("text"))}
    if "n_chars" in docs.columns:
        values["n_chars"] = F.when(changed, F.length(values["text"]).cast("long")).otherwise(F.col("n_chars"))
    return marked.select(*[values.get(c, docs[c]).alias(c) for c in docs.columns])
