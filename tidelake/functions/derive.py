"""Log and post fields derived from a purchase record.

The producer builds each event's log entry and social post from its
purchase: the log message names the transaction, the post pseudonym wraps the
customer's names in a fixed prefix and suffix, and both dates repeat the
purchase's business date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Log message template: this text followed by the transaction id in decimal.
LOG_MESSAGE_PREFIX = "Processed transaction "
# Pseudonym template: PREFIX + first name + "_" + last name + SUFFIX.
PSEUDONYM_PREFIX = "Lolo"
PSEUDONYM_SUFFIX = "Umami85"


def derive_log_post_fields(df: DataFrame, prefix: str = PSEUDONYM_PREFIX,
                           suffix: str = PSEUDONYM_SUFFIX) -> DataFrame:
    """Add ``message``, ``pseudonym``, ``logDate`` and ``postDate``.

    ``message`` is null without a transaction id and ``pseudonym`` is null
    when either name is missing (``concat`` propagates nulls); names are kept
    exactly as entered.
    """
    return df.withColumns({
        "message": F.concat(F.lit(LOG_MESSAGE_PREFIX), F.col("transactionID").cast("string")),
        "pseudonym": F.concat(F.lit(prefix), F.col("customerFirstName"), F.lit("_"),
                              F.col("customerLastName"), F.lit(suffix)),
        "logDate": F.col("lastTransactionDate"),
        "postDate": F.col("lastTransactionDate"),
    })
