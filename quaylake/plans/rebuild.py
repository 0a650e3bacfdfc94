"""Rebuild the order lines after files were sent again under names that had already landed.

The content of a file that was sent again replaces what its name brought before, instead of adding
to it. The table is replaced only when all fail rules pass, so readers keep the former one until then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaylake.operators.orders import flatten_order_lines
from quaylake.plans import retail
from quaylake.session import new_run_dir, use_utc
from quaylake.sources import inbox
from quaylake.sources.manifest import INBOX_PREFIX, LANDING_PREFIX
from quaylake.sources.store import rebase
from quaylake.sources.tables import (DELIVERY_LINES, ORDER_FEED, publish_checked, read_published,
                                     read_table)


def replace_files(feed: DataFrame, lines: DataFrame) -> DataFrame:
    """The order feed with the rows of every file in ``lines`` taken from there.

    ``lines`` holds (file_key, line_no, line) of order files in the inbox. Lines that can't be
    parsed are left out. A file without any sound line still replaces its former rows.
    """
    landed = rebase("file_key", INBOX_PREFIX, LANDING_PREFIX)
    rows = (inbox.parse_json_lines(lines, inbox.ORDER_JSON_FIELDS, "file_key")
            .where("corrupt_record is null").withColumn("source_file", landed))
    columns = [name for name, _ in inbox.ORDER_JSON_FIELDS] + ["source_file"]
    sent_again = lines.select(landed.alias("source_file")).distinct()
    # The names of the files are few, so that the feed needn't be shuffled to leave out their rows.
    return (feed.join(F.broadcast(sent_again), "source_file", "left_anti").select(*columns)
            .unionByName(rows.select(*columns)))


def rebuild_order_lines(feed: DataFrame, lines: DataFrame, target: str) -> DataFrame:
    """Publish the order lines anew at ``target``, and the unparsable lines at its ``.unparsable``.

    Raises ``QualityRuleViolation`` and leaves the former table in place when a fail rule is broken.
    """
    publish_checked(inbox.corrupt_lines(lines), f"{target}.unparsable", lambda: None)
    typed = retail.typed_orders(replace_files(feed, lines), "source_file")
    return publish_checked(flatten_order_lines(retail.ORDER_RULES.keep_valid(typed), "source_file"),
                           target, lambda: retail.enforce_order_rules(typed))


def order_table_rebuild_job(spark: SparkSession, root: str) -> DataFrame:
    """Order lines of the feed, with the order files waiting in the inbox taken over."""
    use_utc(spark)
    target = f"{new_run_dir(spark, 'order_table_rebuild')}/order_lines"
    rebuild_order_lines(read_table(spark, root, ORDER_FEED),
                        inbox.feed_lines(read_table(spark, root, DELIVERY_LINES), "orders"), target)
    return read_published(spark, target)
