"""SentencePiece encoding and decoding that distributes very large documents across tasks.

A large document is split into chunks at arbitrary character offsets. A piece may span a chunk boundary, and which one
does may depend on distant text, so each chunk yields a transfer matrix between the candidate pieces at its two ends.
A max-plus scan over the matrices resolves every boundary, and the chunks are then backtraced independently. A
single-chunk document has no boundaries to resolve and is backtraced without a shuffle.
"""

import json
from base64 import b64encode
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    flatten,
    from_json,
    get,
    length,
    lit,
    make_valid_utf8,
    posexplode_outer,
    regexp_replace,
    sequence,
    sort_array,
    struct,
    transform,
)
from sentencepiece import SentencePieceProcessor

from lauter.functions.columns import quoted_col
from lauter.llm.batches import ArrayFunction, map_texts_with_setup, slice_by_size
from lauter.llm.lattice import SPACE, Lattice, normal_piece_ids
from lauter.llm.max_plus import MATRIX_TYPE, STEPS_PER_BLOCK, best_paths
from lauter.llm.tables import document_key

CHUNK_CHARS = 32_768


def encode(
    docs: DataFrame,
    model_path: str,
    chunk_chars: int = CHUNK_CHARS,
    chunks_per_block: int = STEPS_PER_BLOCK,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Encode each document's full text, returning its id and piece ``ids``.

    The ids match the SentencePiece library regardless of chunk size, although a unigram model may break ties between
    equally scored paths differently. Null or empty text yields no ids. Returns one row per input row, including rows
    with null or duplicate ids. Other columns are ignored, and empty input produces an empty result.
    """
    proto = Path(model_path).read_bytes()
    model = SentencePieceProcessor(model_proto=proto)
    margin = max(map(len, normal_piece_ids(model)))
    if chunk_chars < 4 * margin:
        raise ValueError(
            f"chunk_chars must be at least {4 * margin}, four times the longest piece"
        )

    def setup() -> ArrayFunction:
        normalizer = SentencePieceProcessor(model_proto=proto)
        lattice = Lattice(proto)
        return lambda texts: lattice.encode(
            pa.array(map(normalizer.normalize, texts.to_pylist()), pa.large_string())
        )

    texts = docs.select(
        quoted_col(id_col).alias("id"),
        coalesce(quoted_col(text_col), lit("")).alias("text"),
    )
    is_large = length("text") > chunk_chars
    small_docs = texts.where(~is_large).select(
        "id", map_texts_with_setup(col("text"), setup, "array<int>").alias("ids")
    )
    chunks = _split_into_chunks(texts.where(is_large), proto, chunk_chars, margin)
    encoded = small_docs.unionByName(_encode_chunks(chunks, proto, chunks_per_block))

    ids, unk_id = col("ids"), model.unk_id()
    if not model.is_byte(
        model.piece_to_id("<0x00>")
    ):  # Without byte fallback, consecutive unknowns become one piece.
        ids = F.filter(
            "ids",
            lambda piece_id, i: (piece_id != unk_id)
            | ~get("ids", i - 1).eqNullSafe(unk_id),
        )
    return encoded.select(col("id").alias(id_col), ids.alias("ids"))


def decode(ids: Column, model_path: str) -> Column:
    """Decode an array of piece ids to text using only built-in Spark functions.

    The round trip is lossless if the model has byte fallback and applies no normalization, except that the whitespace
    marker U+2581 decodes to a space. A null array decodes to an empty string. Null or out-of-vocabulary ids decode as
    the unknown piece, and invalid UTF-8 bytes as U+FFFD.
    """
    model = SentencePieceProcessor(model_file=model_path)
    base64_pieces = [
        b64encode(_piece_to_bytes(model, piece_id)).decode()
        for piece_id in range(model.get_piece_size())
    ]
    # Spark constant-folds this expression. A byte piece may not be valid UTF-8 until joined with adjacent pieces.
    vocabulary = from_json(lit(json.dumps(base64_pieces)), "array<binary>").cast(
        "array<string>"
    )
    pieces = transform(
        coalesce(ids, array()), lambda piece_id: get(vocabulary, piece_id)
    )
    text = make_valid_utf8(array_join(pieces, "", model.decode([model.unk_id()])))
    return (
        regexp_replace(text, "^ ", "")
        if model.normalize("a").startswith(SPACE)
        else text
    )


def _piece_to_bytes(model: SentencePieceProcessor, piece_id: int) -> bytes:
    piece = model.id_to_piece(piece_id)
    if model.is_byte(piece_id):
        return bytes([int(piece.strip("<>"), 16)])
    if model.is_control(piece_id) or model.is_unknown(piece_id):
        return model.decode([piece_id]).encode()
    return piece.replace(SPACE, " ").encode()


def _split_into_chunks(
    texts: DataFrame, proto: bytes, chunk_chars: int, margin: int
) -> DataFrame:
    """Split documents into chunk rows, shuffled by document key (``chain``) and chunk index (``step``).

    A chunk is ``window[start:stop]``, where the window includes a margin of normalized text on both sides. Chunks of
    duplicate rows are deduplicated, with the original row count stored in ``copies``.
    """
    chunk_type = pa.struct(
        {"window": pa.string(), "start": pa.int32(), "stop": pa.int32()}
    )

    def split_text(text: str) -> list[tuple[str, int, int]]:
        n_chunks = max(1, -(-len(text) // chunk_chars))
        bounds = [i * len(text) // n_chunks for i in range(n_chunks + 1)]
        spans = [
            (max(0, start - margin), start, stop)
            for start, stop in zip(bounds, bounds[1:])
        ]
        return [
            (text[offset : stop + margin], start - offset, stop - offset)
            for offset, start, stop in spans
        ]

    def setup() -> ArrayFunction:
        model = SentencePieceProcessor(model_proto=proto)
        return lambda batch: pa.array(
            [split_text(model.normalize(text)) for text in batch.to_pylist()],
            pa.list_(chunk_type),
        )

    windows = map_texts_with_setup(
        col("text"), setup, "array<struct<window: string, start: int, stop: int>>"
    )
    chunks = texts.select(
        document_key("id", "text").alias("chain"),
        posexplode_outer(windows).alias("step", "chunk"),
    )
    return chunks.groupBy("chain", "step").agg(
        first("chunk").alias("chunk"), count("*").alias("copies")
    )


def _encode_chunks(chunks: DataFrame, proto: bytes, chunks_per_block: int) -> DataFrame:
    """Encode ``chunks`` and reassemble them into one (``id``, ``ids``) row per original document."""

    @arrow_udf(MATRIX_TYPE)
    def compute_matrices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lattice = None
        for batch in batches:
            lattice = lattice or Lattice(proto)
            matrices = [
                lattice.transfer(*chunk.as_py().values()).tolist() for chunk in batch
            ]
            yield pa.array(matrices, pa.list_(pa.list_(pa.float64())))

    def slice_window(
        lattice: Lattice,
        window: str,
        start: int,
        stop: int,
        entry_state: int,
        exit_state: int,
    ) -> str:
        """Return the text from the end of the chunk's entry piece to the end of its exit piece."""
        return window[
            lattice.states(window, start)[entry_state][1] : lattice.states(
                window, stop
            )[exit_state][1]
        ]

    @arrow_udf("array<int>")
    def backtrace(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lattice = None
        for batch in batches:
            lattice = lattice or Lattice(proto)
            for sub_batch in slice_by_size(
                batch, pc.binary_length(batch.field("window")).to_numpy()
            ):
                yield lattice.encode(
                    pa.array(
                        slice_window(lattice, *chunk.as_py().values())
                        for chunk in sub_batch
                    )
                )

    states = best_paths(
        chunks.select("chain", "step", compute_matrices("chunk").alias("matrix")),
        chunks_per_block,
    )
    encoded_chunks = chunks.join(states, ["chain", "step"]).withColumn(
        "ids", backtrace(struct("chunk.*", "entry", "exit"))
    )
    ordered_ids = sort_array(collect_list(struct("step", "ids")))["ids"]
    encoded_docs = encoded_chunks.groupBy("chain", "copies").agg(
        flatten(ordered_ids).alias("ids")
    )
    return encoded_docs.select(
        "chain.id", "ids", explode(sequence(lit(1), "copies"))
    ).select("id", "ids")
