"""Line-level deduplication: align each document with earlier ones and remove the lines copied from them.

1. Hash lines and *passages*, and compute each hash's document frequency. A passage is a line plus enough adjacent
   lines to make a chance match unlikely.
2. Remove each passage from all but the first document containing it. Any other line that occurs in an earlier
   document is *unresolved* (``is_open``).
3. Pair each document that has unresolved lines with the earlier documents containing its rare lines. The sequence of
   its frequent lines is its *signature* (``outline``), and an ordered pair of them is a *line pair* (``couple``). Also
   pair it with the first document that has the same signature or, if it is that document, with the first document
   containing each line pair that has an unresolved line.
4. Align the common lines of each candidate pair with patience diff. If the overlap is large enough, remove the
   aligned lines from the later document.
5. For only the frequent lines that are still unresolved, search all earlier signatures and align in the same way.

The result equals that of aligning every document with every earlier one: only pairs that cannot affect it are pruned.
"""

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    desc,
    exists,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    min_by,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from lauter.functions.columns import let, quoted_col
from lauter.llm.batches import map_texts
from lauter.llm.patience import align
from lauter.llm.tables import to_keyed_structs, document_key
from lauter.operators.joins import join_null_safe, union_all
from lauter.sources.files import materialize_compact

MAX_RARE_DOC_FREQUENCY = 20
MIN_OVERLAP_CHARS = 50

# A signature with more lines is *long*: it has too many line pairs to enumerate, so it is searched by single lines.
_MAX_PAIRED_LINES = 16


def remove_duplicate_lines(
    docs: DataFrame,
    rare_documents: int = MAX_RARE_DOC_FREQUENCY,
    min_overlap_chars: int = MIN_OVERLAP_CHARS,
    moved_blocks: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
    removed_col: str | None = None,
) -> DataFrame:
    """Return all rows and columns of ``docs``, with lines copied from earlier documents removed from each text.

    Lines that align with an earlier document are removed if they total at least ``min_overlap_chars`` characters. A
    line is rare if it occurs in at most ``rare_documents`` documents, which controls candidate pair generation. A diff
    cannot align moved or repeated passages; ``moved_blocks`` removes those too, so each passage remains only in the
    first document containing it. ``removed_col`` names a column to add or replace with the zero-based numbers of the
    removed lines.

    Lines are split on line feeds and compared after trimming whitespace. Blank lines are ignored and preserved. Null
    and empty texts are unchanged, long texts are not truncated, and a text with all its lines removed becomes empty.
    Documents are ordered by ascending id, nulls first, with ties broken by a hash of the text. Rows with the same id
    and text count as one document and get the same edits. Other columns pass through, and an empty input gives an
    empty result.
    """
    shared_hashes = _shared_hashes(docs, min_overlap_chars, id_col, text_col)
    signatures = _build_signatures(
        shared_hashes, rare_documents, min_overlap_chars, moved_blocks
    )
    lines = shared_hashes.where("is_line")
    first_docs = _first_doc_per_signature(signatures)
    line_pairs = materialize_compact(_hash_line_pairs(first_docs, min_overlap_chars))
    candidates = _rare_line_candidates(signatures).unionByName(
        _initial_candidates(signatures, first_docs, line_pairs)
    )
    resolved = materialize_compact(
        _aligned_lines(candidates, lines, min_overlap_chars).distinct()
    )
    candidates = _remaining_candidates(
        _exclude_resolved_lines(signatures, resolved),
        first_docs,
        line_pairs,
        min_overlap_chars,
    )
    deletions = union_all(
        resolved,
        _aligned_lines(candidates, lines, min_overlap_chars),
        signatures.select("doc", explode("moved").alias("line")),
    )
    deletions = deletions.groupBy("doc").agg(
        sort_array(collect_set("line")).alias("removed")
    )

    text = col("row")[text_col]
    columns = {name: col("row")[name] for name in docs.columns}
    columns[text_col] = when(col("removed").isNull(), text).otherwise(
        _drop_lines(text, col("removed"))
    )
    if removed_col:
        columns[removed_col] = coalesce("removed", array().cast("array<int>"))
    joined = to_keyed_structs(docs, id_col, text_col).join(deletions, "doc", "left")
    return joined.select([value.alias(name) for name, value in columns.items()])


def _shared_hashes(
    docs: DataFrame, min_passage_chars: int, id_col: str, text_col: str
) -> DataFrame:
    """Return one row per document and hash, for hashes that occur in more than one document.

    ``holders`` is the hash's document frequency, and ``first`` is the earliest document containing it.
    """
    hashed = docs.select(
        document_key(id_col, text_col).alias("doc"),
        _hash_lines_and_passages(quoted_col(text_col), min_passage_chars).alias(
            "hashes"
        ),
    )
    doc_hashes = materialize_compact(hashed.dropDuplicates(["doc"])).select(
        "doc", size("hashes").alias("size"), "hashes"
    )
    doc_hashes = doc_hashes.select("doc", "size", inline("hashes"))
    doc_frequencies = doc_hashes.groupBy("hash").agg(
        count("*").alias("holders"), F.min("doc").alias("first")
    )
    return materialize_compact(
        join_null_safe(doc_hashes, doc_frequencies.where(col("holders") > 1), ["hash"])
    )


def _hash_lines_and_passages(text: Column, min_passage_chars: int) -> Column:
    """Return ``hash``, ``chars``, ``is_line`` and the covered ``lines`` for each distinct line and passage."""
    fields = {
        "hash": pa.int64(),
        "chars": pa.int32(),
        "is_line": pa.bool_(),
        "lines": pa.list_(pa.int32()),
    }

    def hash_document(doc_text: str) -> list[tuple]:
        stripped = [line.strip() for line in doc_text.split("\n")]
        line_numbers = [
            line_number for line_number, line in enumerate(stripped) if line
        ]
        lines = [stripped[line_number] for line_number in line_numbers]
        covered_lines = defaultdict(set)
        for start, line in enumerate(lines):
            covered_lines[line, len(line), True].add(line_numbers[start])
            for step in (1, -1) if len(line) < min_passage_chars else ():
                end, chars = start, len(line)
                while chars < min_passage_chars and 0 <= end + step < len(lines):
                    end, chars = end + step, chars + len(lines[end + step])
                if chars >= min_passage_chars:
                    span = slice(min(start, end), max(start, end) + 1)
                    covered_lines["\n".join(lines[span]), chars, False].update(
                        line_numbers[span]
                    )
        return [
            (
                xxh3_64_intdigest(content.encode()) - 2**63,
                chars,
                is_line,
                list(positions),
            )
            for (content, chars, is_line), positions in covered_lines.items()
        ]

    return map_texts(
        text,
        lambda texts: pa.array(
            map(hash_document, texts.to_pylist()), pa.list_(pa.struct(fields))
        ),
        "array<struct<hash: bigint, chars: int, is_line: boolean, lines: array<int>>>",
    )


def _build_signatures(
    shared_hashes: DataFrame,
    rare_documents: int,
    min_passage_chars: int,
    moved_blocks: bool,
) -> DataFrame:
    """Return each document's ``moved`` lines to remove, ``rare`` line hashes, ``frequent`` lines and signature.

    The signature (``outline``) is the hash of the frequent lines. It is null if they cannot align an unresolved line
    of any document: either their total length is too short, or each is a passage that is removed anyway.
    """
    is_duplicate = col("doc") != col("first")
    in_passage = F.max(is_duplicate & (col("chars") >= min_passage_chars)).over(
        Window.partitionBy("doc", "line")
    )
    lines = shared_hashes.repartition("doc").withColumn("line", explode("lines"))
    lines = lines.withColumn("is_moved", in_passage & lit(moved_blocks)).where(
        "is_line"
    )
    lines = lines.withColumn("is_open", is_duplicate & ~col("is_moved"))
    frequent_line = when(
        col("holders") > rare_documents,
        struct("line", "hash", "chars", "holders", "is_open"),
    )
    signatures = lines.groupBy("doc", "size").agg(
        collect_list(when(col("is_moved"), col("line"))).alias("moved"),
        F.max("is_open").alias("is_open"),
        collect_set(when(frequent_line.isNull(), col("hash"))).alias("rare"),
        sort_array(collect_list(frequent_line)).alias("frequent"),
    )
    can_align = _array_sum(col("frequent.chars")) >= min_passage_chars
    can_be_unresolved = exists(
        "frequent.chars",
        lambda chars: (chars < min_passage_chars) | lit(not moved_blocks),
    )
    signature = when(can_align & can_be_unresolved, xxhash64("frequent.hash"))
    return materialize_compact(signatures.withColumn("outline", signature))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("bigint"), lambda acc, x: acc + x)


def _first_doc_per_signature(signatures: DataFrame) -> DataFrame:
    """Return the earliest document (``holder``) for each signature, with its ``frequent`` lines."""
    first_doc = min_by(struct(struct("doc", "size").alias("holder"), "frequent"), "doc")
    first_docs = (
        signatures.where(col("outline").isNotNull())
        .groupBy("outline")
        .agg(first_doc.alias("first"))
    )
    return materialize_compact(first_docs.select("outline", "first.*"))


def _rare_line_candidates(signatures: DataFrame) -> DataFrame:
    """Pair each document that has unresolved lines (``later``) with every ``earlier`` one sharing a rare line.

    An alignment can favour rare lines over frequent ones, so a document sharing a rare line cannot represent the
    others with its signature. The next document with that signature is therefore paired as well.
    """
    doc_ref = struct("doc", "size")
    has_rare = size("rare") > 0

    # Within a signature, the first document without rare lines represents all such documents.
    signature_groups = signatures.where(col("outline").isNotNull()).groupBy(
        "outline", when(has_rare, col("doc"))
    )
    next_doc = lead("holder").over(Window.partitionBy("outline").orderBy("holder"))
    successors = signature_groups.agg(F.min(doc_ref).alias("holder")).select(
        "holder", next_doc.alias("next")
    )
    rare_line_docs = (
        signatures.where(has_rare)
        .select(doc_ref.alias("holder"), "is_open", "rare")
        .join(successors, "holder", "left")
    )

    # A rare line has a short posting list, so its pairs can be generated within a single row.
    postings = sort_array(collect_list(struct("holder", "next", "is_open")))
    inverted_index = (
        rare_line_docs.withColumn("hash", explode("rare"))
        .groupBy("hash")
        .agg(postings.alias("holders"))
    )
    unresolved = inverted_index.select(
        "holders", posexplode("holders").alias("place", "one")
    ).where("one.is_open")
    preceding = F.slice("holders", 1, col("place"))
    earlier = explode(concat(preceding["holder"], array_compact(preceding["next"])))
    return unresolved.select(col("one.holder").alias("later"), earlier.alias("earlier"))


def _hash_line_pairs(signatures: DataFrame, min_overlap_chars: int) -> DataFrame:
    """Pair each document's ``frequent`` lines (``one``, ``other``) and hash both lines and their order as ``couple``.

    A short line is paired with every other line, or only with its neighbours in a long signature. A line that is long
    enough to align on its own is paired with itself.
    """
    frequent_lines = col("frequent")

    def pair_line(line: Column, index: Column) -> Column:
        neighbours = when(
            _is_long_signature(), F.slice(frequent_lines, greatest(index, lit(1)), 3)
        ).otherwise(frequent_lines)
        other_lines = F.filter(neighbours, lambda other: other["line"] != line["line"])
        other_lines = when(line["chars"] < min_overlap_chars, other_lines).otherwise(
            array(line)
        )
        return struct(line.alias("one"), other_lines.alias("others"))

    line_pairs = signatures.select(
        "holder", inline(transform(frequent_lines, pair_line))
    )
    line_pairs = line_pairs.select("holder", "one", explode("others").alias("other"))
    return line_pairs.withColumn(
        "couple",
        xxhash64("one.hash", "other.hash", col("one.line") < col("other.line")),
    )


def _is_long_signature() -> Column:
    return size("frequent") > _MAX_PAIRED_LINES


def _filter_unresolved_signatures(signatures: DataFrame) -> DataFrame:
    return signatures.where(
        col("outline").isNotNull() & array_contains("frequent.is_open", True)
    )


def _initial_candidates(
    signatures: DataFrame, first_docs: DataFrame, line_pairs: DataFrame
) -> DataFrame:
    """Return the candidate pairs that resolve most frequent lines.

    The number of pairs per document is bounded by its own lines, regardless of their document frequency.
    """
    unresolved = _filter_unresolved_signatures(signatures).select(
        "outline", struct("doc", "size").alias("later")
    )
    by_signature = join_null_safe(
        unresolved,
        first_docs.select("outline", col("holder").alias("earlier")),
        ["outline"],
    )
    unresolved = line_pairs.where("one.is_open").select(
        "couple", col("holder").alias("later")
    )
    by_line_pair = join_null_safe(
        unresolved,
        line_pairs.groupBy("couple").agg(F.min("holder").alias("earlier")),
        ["couple"],
    )
    return by_signature.drop("outline").unionByName(by_line_pair.drop("couple"))


def _exclude_resolved_lines(signatures: DataFrame, resolved: DataFrame) -> DataFrame:
    """Clear ``is_open`` on ``resolved`` lines and return the documents that still have unresolved frequent lines."""
    lines = _filter_unresolved_signatures(signatures).select(
        "doc", "size", inline("frequent")
    )
    lines = lines.join(
        resolved.withColumn("is_settled", lit(True)), ["doc", "line"], "left"
    )
    lines = lines.withColumn("is_open", col("is_open") & col("is_settled").isNull())
    frequent_lines = sort_array(
        collect_list(struct("line", "hash", "chars", "holders", "is_open"))
    )
    docs = lines.groupBy(struct("doc", "size").alias("holder")).agg(
        frequent_lines.alias("frequent")
    )
    return materialize_compact(docs.where(array_contains("frequent.is_open", True)))


def _remaining_candidates(
    unresolved: DataFrame,
    first_docs: DataFrame,
    line_pairs: DataFrame,
    min_overlap_chars: int,
) -> DataFrame:
    """Pair each ``unresolved`` document (``later``) with the first document of each signature that could resolve a line.

    A match must contain one of that line's pairs. Pairs with the most frequent lines are skipped while their combined
    length with that line is below the overlap threshold. Long signatures do not enumerate all their line pairs, so if
    either signature is long, the documents are joined on a single line instead.
    """
    later = col("holder").alias("later")
    earlier = col("holder").alias("earlier")
    frequency_window = Window.partitionBy("holder", "one.line").orderBy(
        desc("other.holders"), "other.line"
    )
    is_selective = (
        col("one.chars") + F.sum("other.chars").over(frequency_window)
        >= min_overlap_chars
    )
    probes = _hash_line_pairs(
        unresolved.where(~_is_long_signature()), min_overlap_chars
    ).where("one.is_open")
    probes = (
        probes.withColumn("is_telling", is_selective)
        .where("is_telling")
        .select("couple", later)
    )
    by_line_pair = probes.join(line_pairs.select("couple", earlier), "couple")

    inverted_index = first_docs.select(
        earlier,
        _is_long_signature().alias("in_long"),
        array_distinct("frequent.hash").alias("hashes"),
    )
    inverted_index = inverted_index.select(
        "earlier", "in_long", explode("hashes").alias("hash")
    )
    in_long = explode(array_distinct(array(lit(True), ~col("is_long"))))
    probes = _select_probe_lines(unresolved, min_overlap_chars).select(
        later, "hash", in_long.alias("in_long")
    )
    by_line = probes.join(inverted_index, ["hash", "in_long"])
    return by_line_pair.select("later", "earlier").union(
        by_line.select("later", "earlier")
    )


def _select_probe_lines(signatures: DataFrame, min_overlap_chars: int) -> DataFrame:
    """Return the ``hash`` of each line used to look up a document's candidates, with its signature's ``is_long`` flag.

    A match must contain an unresolved line. It must also contain a line other than the most frequent few, which are
    too short to align on their own (prefix filtering). Either set finds all matches, so the one with the lower total
    document frequency is used.
    """
    doc_window = Window.partitionBy("holder")
    lines = signatures.select(
        "holder", _is_long_signature().alias("is_long"), "frequent"
    ).repartition("holder")
    lines = lines.select("holder", "is_long", inline("frequent"))
    lines = lines.groupBy("holder", "is_long", "hash", "holders").agg(
        F.sum("chars").alias("chars"), F.max("is_open").alias("is_open")
    )
    cumulative_chars = F.sum("chars").over(doc_window.orderBy(desc("holders"), "hash"))
    lines = lines.withColumn("is_telling", cumulative_chars >= min_overlap_chars)
    unresolved_cost, selective_cost = (
        F.sum(col(flag_col).cast("int") * col("holders")).over(doc_window)
        for flag_col in ("is_open", "is_telling")
    )
    is_probe = when(unresolved_cost < selective_cost, col("is_open")).otherwise(
        col("is_telling")
    )
    return lines.withColumn("is_sought", is_probe).where("is_sought")


def _aligned_lines(
    pairs: DataFrame, lines: DataFrame, min_overlap_chars: int
) -> DataFrame:
    """Align the candidate pairs and return each duplicate ``doc`` and ``line``, once per pair that flags it."""

    def max_matching_chars(line: Column) -> Column:
        return line["chars"].cast("bigint") * least(
            size(line["earlier"]), size(line["later"])
        )

    overlaps = _common_hashes(pairs, lines).where(
        _array_sum(transform("common", max_matching_chars)) >= min_overlap_chars
    )
    duplicate_line = explode(_find_duplicate_lines(col("common"), min_overlap_chars))
    return overlaps.select(col("later").alias("doc"), duplicate_line.alias("line"))


def _common_hashes(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each pair's ``later`` document and, as ``common``, the positions of shared hashes in both documents.

    The shorter document's hashes are looked up in the longer one, so a huge document is not replicated for each pair.
    The pairs are materialised first; otherwise every downstream task would carry their plan and report its metrics.
    """
    size_keys = [struct(f"{side}.size", f"{side}.doc") for side in ("earlier", "later")]
    pairs = pairs.where(col("earlier") < col("later"))
    pairs = pairs.select(
        least(*size_keys)["doc"].alias("fewer"),
        greatest(*size_keys)["doc"].alias("more"),
    ).distinct()
    probe_lines = lines.select(
        col("doc").alias("fewer"), "hash", "chars", col("lines").alias("in_fewer")
    )
    lookup_lines = lines.select(
        col("doc").alias("more"), "hash", col("lines").alias("in_more")
    )
    matches = (
        materialize_compact(pairs)
        .join(probe_lines, "fewer")
        .join(lookup_lines, ["more", "hash"])
    )
    shorter_is_later = col("fewer") > col("more")
    positions = struct(
        "chars",
        when(shorter_is_later, col("in_more"))
        .otherwise(col("in_fewer"))
        .alias("earlier"),
        when(shorter_is_later, col("in_fewer"))
        .otherwise(col("in_more"))
        .alias("later"),
    )
    overlaps = matches.groupBy("fewer", "more").agg(
        collect_list(positions).alias("common")
    )
    return overlaps.select(greatest("fewer", "more").alias("later"), "common")


def _find_duplicate_lines(common_lines: Column, min_overlap_chars: int) -> Column:
    """Align a document pair and return the numbers of the duplicate lines in the later document."""

    def align_pair(lines: list[dict]) -> list[int]:
        earlier, later = (
            sorted(
                (line_number, line_id)
                for line_id, line in enumerate(lines)
                for line_number in line[side]
            )
            for side in ("earlier", "later")
        )
        aligned = [
            later[j]
            for _, j in align(
                [line_id for _, line_id in earlier], [line_id for _, line_id in later]
            )
        ]
        overlap = sum(lines[line_id]["chars"] for _, line_id in aligned)
        return [
            line_number for line_number, _ in aligned if overlap >= min_overlap_chars
        ]

    @arrow_udf("array<int>")
    def align_batch(pairs: pa.Array) -> pa.Array:
        return pa.array(
            [align_pair(pair.as_py()) for pair in pairs], pa.list_(pa.int32())
        )

    return align_batch(common_lines)


def _drop_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")

    return let(split(text, "\n"), join_remaining_lines)
