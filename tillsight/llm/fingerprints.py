"""Compare versions of a document by small invertible sketches of its paragraphs.

A sketch is an invertible Bloom lookup table: each paragraph digest is added to
three cells, which hold a count and the XOR of their digests. Subtracting two
sketches leaves only what differs. A cell left with a single digest gives it
away; taking it out of its other cells frees more ("peeling"), until all
differing digests are known. If some stay tangled, larger sketches are tried.
A text's digests are dealt into blocks of a few each, with a small sketch per
block, so the work grows with the text's length and not with its square.
Everything runs in Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORDS_PER_PARAGRAPH = 8  # on average; a power of two
DIGESTS_PER_BLOCK = 8
CELLS_PER_ROW = 8
ROUNDS = 12
DOCS_PER_RANGE = 2_000


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _check(digest: Column) -> Column:
    """The digest's low 16 bits, as the others determine them. They are odd, so
    no digest equals the start of a block."""
    return F.xxhash64(F.shiftrightunsigned(digest, 16)).bitwiseAND(0xFFFF).bitwiseOR(1)


def paragraph_digests(text: Column) -> Column:
    """Distinct digests (63 bits) of the text's paragraphs.

    A paragraph starts at a word that hashes, with the word before, to a
    multiple of ``WORDS_PER_PARAGRAPH``. The rule is the same for texts of any
    length, so what two texts share is cut alike in both, and an edit changes
    only the paragraphs it touches.
    """

    def digests(w: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(1), F.size(w)), lambda i: (
            F.xxhash64(F.get(w, i - 2), F.get(w, i - 1)).bitwiseAND(WORDS_PER_PARAGRAPH - 1) == 0) | (i == 1))
        return _let(starts, lambda s: F.transform(s, lambda b, j: F.xxhash64(
            F.array_join(F.slice(w, b, F.coalesce(F.get(s, j + 1), F.size(w) + 1) - b), " "))))

    raw = _let(F.split(text, r"[ \t-\r]+"), digests)
    high = F.transform(raw, lambda d: d.bitwiseAND(0x7FFFFFFFFFFF0000))
    marked = F.transform(high, lambda d: d.bitwiseOR(_check(d)))
    return F.when(text == "", F.array().cast("array<bigint>")).otherwise(F.array_distinct(marked))


def block_bits(digests: Column) -> Column:
    """How many bits choose a digest's block, so that blocks hold at most
    ``DIGESTS_PER_BLOCK`` on average."""
    return F.ceil(F.log2(F.greatest(F.size(digests) / DIGESTS_PER_BLOCK, F.lit(1)))).cast("int")


def in_blocks(digests: Column, bits: Column) -> Column:
    """The digests dealt into ``2**bits`` arrays by their highest bits."""

    def cut(s: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(1), F.size(s)), lambda i: F.get(s, i - 1).bitwiseAND(1) == 0)
        return _let(starts, lambda at: F.transform(at, lambda b, j: F.slice(
            s, b + 1, F.coalesce(F.get(at, j + 1), F.size(s) + 1) - b - 1)))

    def firsts(n: Column) -> Column:
        blocks = F.sequence(F.lit(0).cast("long"), F.call_function("shiftleft", F.lit(1).cast("long"), n) - 1)
        return F.transform(blocks, lambda i: F.call_function("shiftleft", i, 63 - n))

    return _let(F.sort_array(F.concat(digests, _let(bits, firsts))), cut)


def _cell_of(digest: Column, row: int, per_row: Column) -> Column:
    """The digest's cell in one of the three rows of a sketch. The bits that
    choose its block are not used."""
    part = F.shiftrightunsigned(digest, 10 * row + 16).bitwiseAND(0x3FF).cast("int")
    return part % per_row + row * per_row


def sketch(digests: Column, per_row: Column) -> Column:
    """Cells of count and XOR of one block, in three rows of ``per_row``."""

    def row(r: int, p: Column) -> Column:
        placed = F.transform(digests, lambda d: F.struct(_cell_of(d, r, p).alias("c"), d.alias("x")))
        return _let(placed, lambda all_: F.transform(F.sequence(r * p, (r + 1) * p - 1), lambda i: _let(
            F.filter(all_, lambda d: d.c == i),
            lambda mine: F.struct(F.size(mine).alias("n"), F.aggregate(
                mine, F.lit(0).cast("long"), lambda a, d: a.bitwiseXOR(d.x)).alias("x")))))

    return _let(per_row, lambda p: F.concat(*[row(r, p) for r in range(3)]))


def differences(a: Column, b: Column, per_row: Column) -> Column:
    """Number of digests in only one of two sketches of equal size, or NULL if
    peeling does not recover them all."""
    left = F.filter(F.zip_with(a, F.transform(b, lambda q, i: F.struct(q.n.alias("n"), q.x.alias("x"), i.alias("i"))), lambda p, q: F.struct(
        q.i.alias("i"), (p.n - q.n).alias("n"), p.x.bitwiseXOR(q.x).alias("x"))), lambda c: (c.n != 0) | (c.x != 0))

    def peel(state: Column, p: Column) -> Column:
        pure = F.array_distinct(F.transform(
            F.filter(state.cells, lambda c: (F.abs(c.n) == 1) & (_check(c.x) == c.x.bitwiseAND(0xFFFF))),
            lambda c: F.struct(c.n.alias("n"), c.x.alias("x"), *[_cell_of(c.x, r, p).alias(f"c{r}") for r in range(3)])))

        def without(c: Column, known: Column) -> Column:
            mine = F.filter(known, lambda d: (d.c0 == c.i) | (d.c1 == c.i) | (d.c2 == c.i))
            return F.aggregate(mine, c, lambda s, d: F.struct(
                s.i.alias("i"), (s.n - d.n).alias("n"), s.x.bitwiseXOR(d.x).alias("x")))

        return _let(pure, lambda known: F.struct(
            F.filter(F.transform(state.cells, lambda c: without(c, known)), lambda c: (c.n != 0) | (c.x != 0)).alias("cells"),
            (state.found + F.size(known)).alias("found")))

    start = F.struct(left.alias("cells"), F.lit(0).alias("found"))
    return _let(per_row, lambda p: F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)), start, lambda s, _: F.when(F.size(s.cells) == 0, s).otherwise(peel(s, p)),
        lambda s: F.when(F.size(s.cells) == 0, s.found)))


def sketches(digests: Column, bits: Column) -> Column:
    """One sketch for each of the ``2**bits`` blocks of a text's digests."""
    return F.transform(in_blocks(digests, bits), lambda d: sketch(d, F.lit(CELLS_PER_ROW)))


def _block_differences(a: Column, b: Column, sketch_a: Column, sketch_b: Column) -> Column:
    """Number of digests in only one of two blocks, from their sketches, or larger
    ones of the digests where those fail, or the digests themselves."""
    both = F.size(a) + F.size(b)
    tries = [differences(sketch_a, sketch_b, F.lit(CELLS_PER_ROW))]
    for factor in (1, 2, 4):
        per_row = F.ceil(both * factor / 2).cast("int") + CELLS_PER_ROW
        tries.append(differences(sketch(a, per_row), sketch(b, per_row), per_row))
    return F.coalesce(*tries, F.size(F.array_except(a, b)) + F.size(F.array_except(b, a)))


def likeness(a: Column, b: Column, sketches_a: Column, sketches_b: Column) -> Column:
    """Share of paragraphs (0 to 1) that two texts with digests ``a`` and ``b``
    have in common. The text with fewer blocks is sketched again in as many as
    the other has. Two texts without paragraphs are alike."""
    both = F.size(a) + F.size(b)
    bits = F.greatest(block_bits(a), block_bits(b))
    size = F.greatest(F.size(sketches_a), F.size(sketches_b))

    def side(digests: Column, own: Column) -> Column:
        return F.when(F.size(own) == size, own).otherwise(sketches(digests, bits))

    blocks = F.arrays_zip(in_blocks(a, bits).alias("a"), in_blocks(b, bits).alias("b"),
                          side(a, sketches_a).alias("s"), side(b, sketches_b).alias("t"))
    differ = F.aggregate(F.transform(blocks, lambda x: _block_differences(x["a"], x["b"], x["s"], x["t"])),
                         F.lit(0), lambda n, d: n + d)
    return F.when(both == 0, 1.0).otherwise(1 - differ / both).cast("double")


def sketch_text(blocks: Column) -> Column:
    """A text's sketches as text: count and XOR of each cell in hexadecimal."""
    return F.array_join(F.transform(F.flatten(blocks), lambda c: F.concat(F.hex(c.n), F.lit(":"), F.hex(c.x))), " ")


def with_next(docs: DataFrame, id_col: str, columns: list[str]) -> DataFrame:
    """``docs`` with ``next``, a struct of ``columns`` of the row with the next
    smaller id; after the last comes the first. Rows of one id follow each other
    by their content, and rows without an id come last.

    Rows are dealt into ranges of ids. Each range also gets the first row of the
    one that follows it, so every range finds its neighbours by itself.
    """
    place = F.coalesce(F.col(id_col).cast("double"), F.lit(float("-inf")))
    placed = docs.withColumns({"_place": place, "_tie": F.xxhash64(*columns)})
    parts = max(1, docs.count() // DOCS_PER_RANGE)
    shares = [i / parts for i in range(1, parts)] or [0.5]
    cuts = docs.select(F.col(id_col).cast("double").alias("p")).approxQuantile("p", shares, 0.1 / parts)
    splits = [-float("inf"), *(sorted(set(cuts)) or [0.0]), float("inf")]
    ranged = Bucketizer(splits=splits, inputCol="_place", outputCol="_range").transform(placed)
    tops = sorted(((r["_range"], r["top"]) for r in ranged.groupBy("_range").agg(F.max("_place").alias("top")).collect()), reverse=True)
    guests = [ranged.limit(0)]
    if tops:
        into = F.create_map(*[F.lit(x) for (home, _), (_, top) in zip(tops, tops[1:] + tops[:1]) for x in (top, home)])
        guests = [ranged.where(F.col("_place").isin([t for _, t in tops])).withColumn("_range", F.element_at(into, F.col("_place")))]
    rows = reduce(DataFrame.unionByName, [g.withColumn("_guest", F.lit(1)) for g in guests], ranged.withColumn("_guest", F.lit(0)))
    order = Window.partitionBy("_range").orderBy("_guest", F.desc("_place"), F.desc("_tie"))
    return rows.withColumn("next", F.lead(F.struct(*columns)).over(order)).where("_guest = 0").drop(
        "_place", "_tie", "_range", "_guest")


def compare_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text and an edited version of it, whose last third is
    replaced by the start of the next text (see ``with_next``).

    One row per row of ``docs``: its id, ``n_chars`` (code points), ``edited``
    (the edited text), ``fingerprint``, ``edited_fingerprint`` and the likeness
    of the first fingerprint to the second (``near_edited``) and to the next
    text's (``near_next``). NULL is an empty text; other columns are left out.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    own = docs.select(F.col(id_col), text.alias("text"), F.char_length(text).alias("n"))
    own = own.withColumn("digests", paragraph_digests(F.col("text")))
    third = F.floor(F.col("n") / 3).cast("int")
    paired = with_next(own, id_col, ["text", "digests"])
    edited = F.concat(F.substring("text", F.lit(1), F.col("n") - third), F.substring("next.text", F.lit(1), third))
    paired = paired.select(id_col, "n", "digests", F.col("next.digests").alias("next_digests"), edited.alias("edited"))
    paired = paired.withColumn("edited_digests", paragraph_digests(F.col("edited")))
    drawn = paired.withColumns({new: sketches(F.col(d), block_bits(F.col(d))) for new, d in (
        ("s", "digests"), ("e", "edited_digests"), ("t", "next_digests"))})
    return drawn.select(
        id_col, F.col("n").cast("long").alias("n_chars"), "edited",
        sketch_text(F.col("s")).alias("fingerprint"), sketch_text(F.col("e")).alias("edited_fingerprint"),
        likeness(F.col("digests"), F.col("edited_digests"), F.col("s"), F.col("e")).alias("near_edited"),
        likeness(F.col("digests"), F.col("next_digests"), F.col("s"), F.col("t")).alias("near_next"))
