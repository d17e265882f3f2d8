"""HyperLogLog sketches and Bloom filters over stored links, for querying stories without scanning the news table."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions.numbers import zero_if_missing
from feedloom.functions.time import utc_day
from feedloom.operators.stories import STORY_KEY, filter_rows_with_link

# 2**14 registers give a standard error of 0.8% in at most 16 KB.
_SKETCH_LOG_REGISTERS = 14

# Three stories per 64-bit word and six bits per story give a false positive rate of about 0.2%.
_STORIES_PER_WORD = 3
_BITS_PER_STORY = 6


def story_sketches(categorized: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of stories per category and UTC day, with the exact ``news_count``."""
    sketch = F.hll_sketch_agg(F.xxhash64(*STORY_KEY), _SKETCH_LOG_REGISTERS)
    return (
        filter_rows_with_link(categorized)
        .groupBy("category_id", utc_day("pub_ts").alias("pub_day"))
        .agg(F.count("*").alias("news_count"), sketch.alias("sketch"))
    )


def estimate_distinct_stories(sketches: DataFrame) -> DataFrame:
    """Estimate distinct stories per category and ``period``, which is either a month ('YYYY-MM') or 'all'."""
    month = F.format_string("%04d-%02d", F.year("pub_day"), F.month("pub_day"))
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return (
        sketches.withColumn("period", F.explode(F.array(month, F.lit("all"))))
        .groupBy("category_id", "period")
        .agg(F.sum("news_count").alias("news_count"), estimate.alias("story_estimate"))
    )


def link_filter(news: DataFrame) -> DataFrame:
    """Build a blocked Bloom filter of the stories in ``news``, as a table of 64-bit words.

    All bits for a story are in the same word, so the filter can be built with an aggregation and probed with a join,
    and never has to fit on one machine.
    """
    word_count = F.lit(news.count() // _STORIES_PER_WORD + 1).cast("long")
    words = (
        filter_rows_with_link(news)
        .groupBy(_word(word_count).alias("word"))
        .agg(F.bit_or(_bloom_bit_mask()).alias("bits"))
    )
    return words.withColumn("word_count", word_count)


def probe_link_filter(stories: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Add ``maybe_stored`` by probing a ``link_filter``. False positives are rare and there are no false negatives."""
    with_word_index = stories.withColumn(
        "word", _word(bloom_filter.select("word_count").limit(1).scalar())
    )
    missing_bits = _bloom_bit_mask().bitwiseAND(F.bitwise_not(zero_if_missing("bits")))
    probed = with_word_index.join(bloom_filter.select("word", "bits"), "word", "left")
    return probed.select(*stories.columns, (missing_bits == 0).alias("maybe_stored"))


def _word(word_count: Column) -> Column:
    return F.pmod(F.xxhash64(*STORY_KEY), word_count)


def _bloom_bit_mask() -> Column:
    # Each 6-bit slice of a second, independent hash selects one of the word's 64 bits.
    bit_hash = F.xxhash64(F.lit("bits"), *STORY_KEY)
    positions = [
        F.shiftright(bit_hash, 6 * index).bitwiseAND(63).cast("int")
        for index in range(_BITS_PER_STORY)
    ]
    bits = [
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in positions
    ]
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
