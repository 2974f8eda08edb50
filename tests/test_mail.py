"""Mail attachments against a direct parse of every message with Python's email package."""

from __future__ import annotations

import datetime as dt
import email
import email.policy

from ledgerlake.plans import mail
from ledgerlake.sources.tables import read_table


def _expected_lines(messages):
    out = []
    for m in messages:
        msg = email.message_from_bytes(bytes(m.raw), policy=email.policy.compat32)
        part_no = 0
        for part in msg.walk():
            if part.is_multipart() or part.get("Content-Disposition") is None:
                continue
            name = part.get_filename()
            if not name or ".csv" not in name:
                continue
            part_no += 1
            text = (part.get_payload(decode=True) or b"").decode("utf-8", errors="replace")
            lines = text.split("\n")
            if lines and lines[-1] == "":
                lines = lines[:-1]
            for i, line in enumerate(lines):
                out.append((m.message_no, m.sender, m.received_on, part_no, name, i, line.removesuffix("\r")))
    return sorted(out, key=str)


def test_attachment_lines_match_direct_parse(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        base = f"{data_dir}/{folder}"
        messages = read_table(spark, base, "mail_messages").collect()
        got = sorted((tuple(r) for r in mail.mail_attachment_lines(spark, base).collect()), key=str)
        assert got == _expected_lines(messages)


def _message(no, sender, received_on, attachments):
    """A made-up MIME message with the given (name, text, encoding) attachments."""
    from email.mime.application import MIMEApplication
    from email.mime.multipart import MIMEMultipart
    from email.mime.text import MIMEText

    msg = MIMEMultipart()
    msg["From"] = sender
    msg.attach(MIMEText("body"))
    for name, text in attachments:
        part = MIMEApplication(text.encode(), Name=name or "x")
        if name:
            part["Content-Disposition"] = f'attachment; filename="{name}"'
        else:
            part["Content-Disposition"] = "attachment"
        msg.attach(part)
    return (no, sender, received_on, dt.datetime.combine(received_on, dt.time(9)), "s", msg.as_bytes())


def test_balance_window_and_first_attachment(spark, tmp_path):
    header = "Account,Currency,Cash Balance,Margin,Equity\r\n"
    rows = [
        # Thursday 2024-01-04: belongs to the run of Wednesday 2024-01-03.
        _message(1, "Ops <OPS@BROKER-M.EXAMPLE>", dt.date(2024, 1, 4),
                 [("A_BALANCE_20240103.csv", header + '1,USD,"1,0",NA,\r\n'), ("", header + "x\r\n")]),
        # Same name again in a later message of the same window: ignored.
        _message(2, "ops@broker-m.example", dt.date(2024, 1, 4), [("A_BALANCE_20240103.csv", header + "2,EUR,3,4,5\r\n")]),
        # Saturday: belongs to the run of Thursday 2024-01-04 (window Friday to Monday).
        _message(3, "ops@broker-m.example", dt.date(2024, 1, 6), [("B_BALANCE.csv.bak", header + "3,JPY,1,2,3\r\n")]),
        # Another sender: ignored.
        _message(4, "news@other.example", dt.date(2024, 1, 4), [("C_BALANCE.csv", header + "9,X,1,1,1\r\n")]),
    ]
    schema = "message_no long, sender string, received_on date, received_at timestamp_ntz, subject string, raw binary"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "mail_messages.parquet"))
    got = sorted(tuple(r) for r in mail.mailed_balances(spark, str(tmp_path)).collect())
    assert got == [
        (dt.date(2024, 1, 3), 1, "A_BALANCE_20240103.csv", 1, "1", "USD", "1,0", None, None),
        (dt.date(2024, 1, 4), 3, "B_BALANCE.csv.bak", 1, "3", "JPY", "1", "2", "3"),
    ]
