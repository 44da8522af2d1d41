"""Incremental token counting that avoids re-encoding whole documents after edits.

`count_tokens` builds a segment tree for each document, which can be stored with it. `apply_edits` then re-encodes
only the leaves affected by an edit. Both are narrow transformations, with no shuffle.
"""

import base64
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, size, when
from pyspark.sql.pandas.types import from_arrow_type

from tillwatch.llm.documents import get_unique_column_name, with_struct_fields
from tillwatch.llm.token_tree import TokenTree

# Pre-tokenization pattern for GPT-2-style byte-level BPE. Consuming long whitespace runs in fixed-size chunks gives
# the same matches but avoids a stack overflow in the regex engine.
PRE_TOKEN_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?:\s{200}(?=\s\s))*\s+(?!\S)|\s+"""

EDITS_TYPE = pa.list_(
    pa.struct({"start": pa.int64(), "end": pa.int64(), "replacement": pa.string()})
)
_TOKEN_TREE_TYPE = pa.struct(
    {"chars": pa.list_(pa.int32()), "tokens": pa.list_(pa.int32())}
)
_COUNT_RESULT_TYPE = pa.struct({"n_tokens": pa.int64(), "token_tree": _TOKEN_TREE_TYPE})
_EDIT_RESULT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "n_tokens": pa.int64(),
        "token_tree": _TOKEN_TREE_TYPE,
        "encoded_chars": pa.int64(),
    }
)


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a BPE rank file, with one Base64 token and its rank per line. Serialised to the executors."""

    ranks: bytes

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        return cls(Path(path).read_bytes())

    def counter(self) -> Callable[[str], int]:
        """Return a function that counts the tokens in a string. Special tokens are treated as ordinary text."""
        fields = self.ranks.split()
        ranks = dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
        encoding = tiktoken.Encoding(
            "ranks", pat_str=PRE_TOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        return lambda text: len(encoding.encode_ordinary(text))


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, leaf_chars: int = 256
) -> DataFrame:
    """Encode each `text` in full and add `n_tokens` and `token_tree`. Null and empty texts have zero tokens."""

    @arrow_udf(from_arrow_type(_COUNT_RESULT_TYPE))
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count_fn = vocabulary.counter()
        for texts in batches:
            trees = (
                TokenTree.build(text.as_py() or "", count_fn, leaf_chars)
                for text in texts
            )
            yield pa.array(
                [(tree.total, (tree.chars, tree.tokens)) for tree in trees],
                _COUNT_RESULT_TYPE,
            )

    return with_struct_fields(docs, count_tokens_udf("text"))


def apply_edits(
    docs: DataFrame, edits: Column, vocabulary: Vocabulary, leaf_chars: int = 256
) -> DataFrame:
    """Edit the output of `count_tokens`: update `text`, `n_tokens` and `token_tree`, and add `encoded_chars`.

    `edits` is an array of (`start`, `end`, `replacement`) with offsets in code points. Edits are applied in order,
    each to the result of the previous one. Out-of-range offsets are clamped to the text. A null start skips the edit,
    a null end inserts, and a null replacement deletes. A null text is edited as an empty string, and rows without
    edits are unchanged. A stored tree is rebuilt if its length doesn't match the text.
    """

    def edit_row(
        text: str,
        stored_tree: dict | None,
        row_edits: list[dict],
        count_fn: Callable[[str], int],
    ) -> tuple:
        if stored_tree and stored_tree["chars"][1] == len(text):
            tree = TokenTree(
                text, stored_tree["chars"], stored_tree["tokens"], count_fn, leaf_chars
            )
        else:
            tree = TokenTree.build(text, count_fn, leaf_chars)
        for edit in row_edits:
            if edit and edit["start"] is not None:
                tree.replace(edit["start"], edit["end"] or 0, edit["replacement"] or "")
        return tree.text, tree.total, (tree.chars, tree.tokens), tree.encoded_chars

    @arrow_udf(from_arrow_type(_EDIT_RESULT_TYPE))
    def edit_udf(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        count_fn = vocabulary.counter()
        for texts, trees, batch_edits in batches:
            rows = (
                (
                    edit_row(text.as_py() or "", tree.as_py(), row_edits, count_fn)
                    if row_edits
                    else (None, None, None, 0)
                )
                for text, tree, row_edits in zip(texts, trees, batch_edits.to_pylist())
            )
            yield pa.array(rows, _EDIT_RESULT_TYPE, size=len(texts))

    edits_col = get_unique_column_name(docs, "changes")
    result_col = get_unique_column_name(docs, "edited")
    text_to_edit = when(size(edits_col) > 0, col("text"))
    edited = docs.withColumn(edits_col, edits).withColumn(
        result_col, edit_udf(text_to_edit, "token_tree", edits_col)
    )
    updates = {
        column: coalesce(col(result_col)[column], column)
        for column in ("text", "n_tokens", "token_tree")
    }
    return edited.withColumns(
        {**updates, "encoded_chars": col(result_col)["encoded_chars"]}
    ).drop(edits_col, result_col)
