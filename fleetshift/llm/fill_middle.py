"""Texts rearranged for models that learn to fill in a missing middle.

A text is cut into prefix, middle and suffix, and these are put in another order
behind sentinels that tell them apart.  The work is done on a piece table: a
document is a list of descriptors, each a stretch of an immutable buffer.
There are two buffers, the text and the sentinels.  Cutting splits a
descriptor, an arrangement reorders the list, and the inverse order restores
the text.  Characters are only copied when the result is written, and digests
are taken piece by piece.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TEXT, SENTINELS = 0, 1
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = PREFIX + SUFFIX + MIDDLE
# Order in which a form writes the parts 0 prefix, 1 middle and 2 suffix, with the
# place in MARKS of the sentinel before each.
FORMS = {"psm": ((0, 0), (2, 3), (1, 6)), "spm": ((2, 3), (0, 0), (1, 6))}
RESULT = ("n long, form string, prefix_chars long, middle_chars long, output string, output_sha256 string, "
          "restored_sha256 string")

Piece = tuple[int, int, int]    # buffer, first character, character after the last


def cut(pieces: list[Piece], at: int) -> list[Piece]:
    """Split the piece that holds character ``at`` of the document, so that a piece starts there.

    A cut at the end or at an earlier cut leaves an empty piece, so that every cut adds one.
    """
    for i, (buffer, start, end) in enumerate(pieces):
        if at <= end - start:
            return [*pieces[:i], (buffer, start, start + at), (buffer, start + at, end), *pieces[i + 1:]]
        at -= end - start
    raise ValueError("cut behind the end of the document")


def arrange(parts: list[Piece], form: str) -> list[Piece]:
    """The pieces of a form: its parts in their order, each behind its sentinel."""
    return [piece for part, mark in FORMS[form] for piece in ((SENTINELS, mark, mark + 3), parts[part])]


def restore(output: str, form: str) -> list[Piece]:
    """The pieces of a written form that give the text back, found by its sentinels."""
    if form == "plain":
        return [(TEXT, 0, len(output))]
    marks = [MARKS[mark:mark + 3] for _, mark in FORMS[form]]
    starts = [0]
    for mark in marks[1:]:
        starts.append(output.index(mark, starts[-1] + 3))
    written = [(TEXT, start + 3, end) for start, end in zip(starts, [*starts[1:], len(output)])]
    order = [part for part, _ in FORMS[form]]
    return [written[order.index(part)] for part in range(3)]


def read(pieces: Iterable[Piece], text: str, block: int = 1 << 20) -> Iterator[str]:
    """The characters of the pieces, in blocks."""
    for buffer, start, end in pieces:
        source = text if buffer == TEXT else MARKS
        for at in range(start, end, block):
            yield source[at:min(end, at + block)]


def digest(pieces: Iterable[Piece], text: str) -> str:
    """SHA-256 of the pieces in UTF-8, without joining them."""
    found = hashlib.sha256()
    for block in read(pieces, text):
        found.update(block.encode())
    return found.hexdigest()


def fill_in_middle(docs: DataFrame, text: str = "text", key: str = "doc_id", seed: int = 1, percent: int = 90,
                   suffix_first_percent: int = 20, texts: bool = True) -> DataFrame:
    """Add the form of each document with its digest and the digest of the text restored from it.

    ``percent`` of all documents are rearranged; of these, ``suffix_first_percent`` have
    the suffix first (``spm``), the others the prefix (``psm``).  Cuts and choices depend on
    ``seed`` and the key alone.  A text stays ``plain`` if it is not chosen, empty, or holds a
    sentinel; then there is no prefix or middle.  Lengths are in code points.  A NULL text
    is empty, and a NULL key counts as an empty one.  Columns that bear the name of a result
    column are replaced.  Without ``texts`` the column ``output`` stays NULL, which saves moving it.
    """
    def transform(name, value) -> tuple:
        value = value or ""
        n = len(value)
        draw = hashlib.sha256(f"{seed}:{'' if name is None else name}".encode()).hexdigest()
        at, to, chosen, order = (int(draw[i:i + 8], 16) for i in range(0, 32, 8))
        pieces, form, lengths = [(TEXT, 0, n)], "plain", (None, None)
        if n and chosen % 100 < percent and not any(mark in value for mark in (PREFIX, SUFFIX, MIDDLE)):
            first, second = sorted((at % (n + 1), to % (n + 1)))
            form = "spm" if order % 100 < suffix_first_percent else "psm"
            # the later cut first, so that the earlier one falls into the first piece
            pieces = arrange(cut(cut(pieces, second), first), form)
            lengths = first, second - first
        output = "".join(read(pieces, value))
        return (n, form, *lengths, output if texts else None, digest(pieces, value), digest(restore(output, form), output))

    @F.pandas_udf(RESULT)
    def transformed(names: pd.Series, values: pd.Series) -> pd.DataFrame:
        rows = [transform(*row) for row in zip(names, values)]
        out = pd.DataFrame(rows, columns=[c.split()[0] for c in RESULT.split(", ")])
        return out.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    names = [c.split()[0] for c in RESULT.split(", ")]
    out = docs.withColumn("_form", transformed(F.col(key).cast("string"), F.col(text)))
    return out.withColumns({c: F.col("_form")[c] for c in names}).drop("_form")
