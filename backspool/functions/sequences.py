"""SQL expressions that encode the values of a ``sequence`` column as bitmaps.

Sequence numbers are incremental, so grouping by ``BITMAP_WORD_EXPR`` and aggregating
``BITMAP_BITS_EXPR`` reduces up to 64 messages and their duplicates to one row before any shuffle.
"""

BITMAP_WORD_EXPR = "shiftright(sequence, 6) AS word"
BITMAP_BITS_EXPR = "bit_or(shiftleft(1L, int(sequence & 63))) AS bits"

# Decodes a (word, bits) row into its sequence numbers, in ascending order.
BITMAP_MEMBERS_EXPR = (
    "transform(filter(sequence(0, 63), i -> getbit(bits, i) = 1), i -> word * 64 + i)"
)
