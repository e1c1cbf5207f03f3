"""Finding benchmark items in documents, also when some of their words were changed, added or left out.

Texts are sequences of words, without case or punctuation. A CGK random walk ("Streaming Algorithms for
Embedding and Computing Edit Distance in the Low Distance Regime", Chakraborty, Goldenberg and Koucký, 2016)
turns every item-sized window into a string in which few edits are few differing places. Samples of those
places are hash keys, and a window that shares a key with an item is verified by its exact edit distance.
The benchmark's index goes to the documents, so no document is shuffled.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat,
    floor,
    length,
    lit,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from gridlens.llm.batches import use_small_batches
from gridlens.llm.edit_index import EditIndex
from gridlens.llm.expressions import text_or_empty
from gridlens.llm.tables import stored, totals_before

_LEAK = pa.struct(
    {"item_id": pa.int64(), "distance": pa.int32(), "item_words": pa.int32()}
)
_LEAKS = "array<struct<item_id: long, distance: int, item_words: int>>"


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    max_edit_percent: int = 15,
    target_recall: float = 0.95,
    min_item_words: int = 5,
    block_chars: int = 1_000_000,
) -> DataFrame:
    """Add `leaks` (`item_id`, `distance` and `item_words`, by id) and `contaminated`, true if there are any.

    An item has leaked if some stretch of the text is at most `max_edit_percent` of the item's words away from
    it, in word insertions, deletions and replacements; `distance` is the least such number found. An unedited
    copy is always found, and one with the most edits allowed with a chance of at least `target_recall`.

    `benchmark` has `item_id` and `text`. Items under `min_item_words` words, null ones included, prove nothing
    and match nowhere. Repeated items count once, and equal texts under different ids are all reported. Items
    are indexed in blocks of `block_chars` characters, each of which is one pass over the documents. Null and
    empty texts are clean, and so is everything when there are no items. Texts of any length are searched whole,
    repeated rows get the same result, and no documents give no rows.
    """
    use_small_batches(docs.sparkSession)
    items = benchmark.select(
        col("item_id").cast("long"), text_or_empty().alias("text")
    ).distinct()
    lot = pmod(xxhash64("item_id", "text"), lit(1 << 24))
    items = items.withColumns({"lot": lot, "size": length("text") + 1})
    dealt = items.join(totals_before(items, "lot", "size"), "lot")
    dealt = stored(
        dealt.select(
            "item_id", "text", floor(col("before") / block_chars).alias("block")
        ),
        "items",
    )

    found = docs.drop("leaks", "contaminated").withColumn("leaks", array().cast(_LEAKS))
    for done, (block,) in enumerate(sorted(dealt.select("block").distinct().collect())):
        listed = dealt.filter(col("block") == block).select("item_id", "text").collect()
        index = EditIndex(listed, max_edit_percent, target_recall, min_item_words)
        found = _with_more_leaks(stored(found, "leaks") if done else found, index)
    return found.withColumn("contaminated", size("leaks") > 0)


def _with_more_leaks(found: DataFrame, index: EditIndex) -> DataFrame:
    def search(texts: pa.Array) -> pa.Array:
        return pa.array(index.search(texts.to_pylist()), pa.list_(_LEAK))

    # Without the mark, a filter on the result would be given a search of its own.
    leaks = arrow_udf(search, _LEAKS).asNondeterministic()(text_or_empty())
    return found.withColumn("leaks", sort_array(concat("leaks", leaks)))
