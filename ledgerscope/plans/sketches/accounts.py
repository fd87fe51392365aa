"""Watch list screening and account similarity search."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgerscope.functions.risk import is_type
from ledgerscope.operators.bloom import BloomFilter
from ledgerscope.operators.similarity import find_similar_sets
from ledgerscope.sources.store import TableStore

WATCH_LIST = "watch_list"
_WORD_COUNT = "word_count/watch_list"


def publish_watch_list(store: TableStore, transactions: DataFrame) -> None:
    """Store a Bloom filter of the accounts that received a fraudulent transfer."""
    fraud_transfers = transactions.filter(is_type("TRANSFER") & col("is_fraud"))
    bloom_filter = BloomFilter.build(fraud_transfers, "name_dest")
    with store.commit() as commit:
        commit.replace(WATCH_LIST, bloom_filter.words)
        commit.notes[_WORD_COUNT] = bloom_filter.word_count


def screen_recipients(store: TableStore, feed: DataFrame) -> DataFrame:
    """Flag recipients that may be on the watch list as `possibly_listed` (no false negatives)."""
    snapshot = store.snapshot()
    bloom_filter = BloomFilter(snapshot.read(WATCH_LIST), snapshot.notes[_WORD_COUNT])
    recipients = feed.select("record_id", "namedest")
    return bloom_filter.probe(
        recipients, "namedest", "possibly_listed", spread_by=["record_id"]
    )


def find_linked_senders(
    transactions: DataFrame,
    threshold: Fraction = Fraction(7, 10),
    min_recipients: int = 5,
) -> DataFrame:
    """Find all pairs of senders with similar recipient sets, a sign of common ownership."""
    payments = transactions.select("name_orig", "name_dest").toDF("owner", "member")
    return find_similar_sets(payments, threshold, min_recipients).toDF(
        "account_a", "account_b", "shared_recipients", "similarity"
    )
