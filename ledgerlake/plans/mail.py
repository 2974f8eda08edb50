"""Statements mailed as CSV attachments.

Two brokers mail their statements.  A run for business day D picks the
mail of its window, keeps the first attachment of each file name (by
message number, then position in the message) and parses each CSV data
line into the target columns by position.  Every message belongs to exactly
one run date, which is computed from its received date, so all run dates
load in one job with no loop over days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.dates import shift_business_days
from ledgerlake.functions.text import NULL_TOKENS, null_tokens_to_null
from ledgerlake.operators.reshape import first_per_key
from ledgerlake.sources.mail import attachment_lines, mail_attachments
from ledgerlake.sources.tables import MAIL_MESSAGES, read_table

BALANCE_SENDER = "broker-m.example"
POSITION_SENDER = "broker-p.example"
BALANCE_COLUMNS = ("account", "currency", "cash_balance", "margin", "equity")
POSITION_COLUMNS = ("client", "exchange", "contract", "lots", "trade_price", "settlement_price", "unrealised_pl")
CLOSEOUT_COLUMNS = ("client", "exchange", "contract", "closeout_lot", "long_price", "short_price", "realised_pl")
POSITION_SUFFIX = "_Open_Position_ATL_"
CLOSEOUT_SUFFIX = "_CloseOut_Trade_ATL_"


def roll_back_to_weekday(d: Column) -> Column:
    """The date itself on a weekday, else the Friday before."""
    return F.when(F.weekday(d) >= 5, F.date_sub(d, F.weekday(d) - 4)).otherwise(d)


def select_messages(messages: DataFrame, sender: str, since=None, before=None) -> DataFrame:
    """Messages whose sender contains ``sender`` (any case), received in ``[since, before)`` if given."""
    out = messages.filter(F.lower("sender").contains(sender.lower()))
    if since is not None:
        out = out.filter(F.col("received_on") >= F.lit(since))
    if before is not None:
        out = out.filter(F.col("received_on") < F.lit(before))
    return out


def mail_attachment_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every line of every named '.csv' attachment of every message.

    ``part_no`` numbers the message's '.csv' attachments from 1;
    ``line_no`` 0 is the header line.
    """
    messages = read_table(spark, base, MAIL_MESSAGES)
    att = mail_attachments(messages).filter(F.col("attachment").contains(".csv"))
    att = att.withColumn(
        "part_no", F.row_number().over(Window.partitionBy("message_no").orderBy("part_seq")).cast("int")
    ).drop("part_seq")
    lines = attachment_lines(att)
    meta = messages.select("message_no", "sender", "received_on")
    return lines.join(meta, "message_no").select(
        "message_no", "sender", "received_on", "part_no", "attachment", "line_no", "line"
    )


def _first_per_name(att: DataFrame) -> DataFrame:
    return first_per_key(att, ["run_date", "attachment"], ["message_no", "part_seq"])


def _parse_rows(att: DataFrame, columns, date_name: str, date_col: str) -> DataFrame:
    lines = attachment_lines(att).filter(F.col("line_no") >= 1)
    schema = ", ".join(f"`{c}` STRING" for c in columns)
    parsed = lines.withColumn("_r", F.from_csv(F.col("line"), schema, {"quote": '"', "escape": '"'}))
    return parsed.select(
        F.col(date_col).alias(date_name),
        "message_no",
        "attachment",
        "line_no",
        *[null_tokens_to_null(F.col("_r").getField(c), NULL_TOKENS).alias(c) for c in columns],
    )


def mailed_balances(spark: SparkSession, base: str) -> DataFrame:
    """Cash balances mailed by the balance broker, dated by the business day before the mail.

    The run for weekday D reads the mail received from the next weekday up
    to (not including) the one after; any attachment whose name contains
    '.csv' counts.
    """
    messages = select_messages(read_table(spark, base, MAIL_MESSAGES), BALANCE_SENDER)
    dated = messages.select(
        "message_no", "raw", shift_business_days(roll_back_to_weekday(F.col("received_on")), -1).alias("run_date")
    )
    att = mail_attachments(dated).join(dated.select("message_no", "run_date"), "message_no")
    att = _first_per_name(att.filter(F.col("attachment").contains(".csv")))
    return _parse_rows(att, BALANCE_COLUMNS, "inserting_date", "run_date")


def _mailed_statement(spark: SparkSession, base: str, suffix: str, columns) -> DataFrame:
    messages = select_messages(read_table(spark, base, MAIL_MESSAGES), POSITION_SENDER)
    run = roll_back_to_weekday(F.col("received_on"))
    dated = messages.select(
        "message_no", "raw", run.alias("run_date"), shift_business_days(run, -1).alias("rec_date")
    )
    att = mail_attachments(dated).join(dated.select("message_no", "run_date", "rec_date"), "message_no")
    expected = F.concat(F.lit(suffix), F.date_format("rec_date", "yyyyMMdd"), F.lit(".csv"))
    att = _first_per_name(att.filter(F.col("attachment").endswith(expected)))
    return _parse_rows(att, columns, "rec_date", "rec_date")


def mailed_positions(spark: SparkSession, base: str) -> DataFrame:
    """Open positions mailed by the position broker, dated by the weekday before the run.

    The run for weekday D reads the mail of [D, next weekday) and takes the
    attachments named '..._Open_Position_ATL_<P>.csv', P the weekday before D.
    """
    return _mailed_statement(spark, base, POSITION_SUFFIX, POSITION_COLUMNS)


def mailed_closeouts(spark: SparkSession, base: str) -> DataFrame:
    """Close-out trades mailed by the position broker, dated by the weekday before the run."""
    return _mailed_statement(spark, base, CLOSEOUT_SUFFIX, CLOSEOUT_COLUMNS)
