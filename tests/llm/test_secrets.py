from __future__ import annotations

import random
import re
import string
import time

from deskmetrics.llm import secrets

# Made-up credentials for the test.
KEY = "AKIA" + "A1B2C3D4E5F6G7"
TEXTS = [
    f"é Password = 'abcdefghijkl' and {KEY}",
    "token: secret: abcdefghijklmnopq",  # the first match takes "secret", which is too short
    "0123456789abcdef0 0123456789abcde",
    None,
    "",
    f"é Password = 'abcdefghijkl' and {KEY}",
]


def test_spans():
    assert secrets.find_secrets(TEXTS[0]) == [("assign", 2, 26), ("access", 32, 50)]
    assert secrets.find_secrets(TEXTS[1]) == []
    assert secrets.find_secrets(TEXTS[2]) == [("hex", 0, 17)]


def test_a_second_run_scans_only_what_is_new(spark, tmp_path):
    ledger = str(tmp_path / "ledger")
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    first = {r["doc_id"]: r["spans"] for r in secrets.scan_secrets(docs, ledger).collect()}
    assert len(first) == 6 and first[0] == first[5] and len(first[0]) == 2 and first[3] is None
    scanned = spark.read.parquet(ledger).count()
    assert scanned == 4  # distinct contents
    more = docs.union(spark.createDataFrame([(9, "new text")], docs.schema))
    assert secrets.scan_secrets(more, ledger).count() == 7
    assert spark.read.parquet(ledger).count() == scanned + 1


def test_redaction_leaves_the_rest(spark, tmp_path):
    rows = [(i, t, i) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    clean = secrets.redact(docs, secrets.scan_secrets(docs, str(tmp_path / "ledger")))
    found = {r["doc_id"]: r["text"] for r in clean.collect()}
    assert clean.columns == docs.columns
    assert found == {**dict(enumerate(TEXTS)), 0: "é [secret]' and [secret]", 5: "é [secret]' and [secret]", 2: "[secret] 0123456789abcde"}


def test_redaction_needs_one_python_process_per_task(spark, tmp_path):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    clean = secrets.redact(docs, secrets.scan_secrets(docs, str(tmp_path / "ledger")))
    above, most = [], 0  # place of each step above a line of the plan, Python steps down to it in its task
    for line in clean._jdf.queryExecution().executedPlan().toString().splitlines():
        if not (step := re.search(r"[A-Za-z]+", line)):
            continue
        while above and above[-1][0] >= step.start():
            above.pop()
        steps = (above[-1][1] if above else 0) + ("Python" in step[0])
        above.append((step.start(), 0 if "Exchange" in step[0] else steps))
        most = max(most, steps)
    assert most == 1


def test_prose_after_a_key_header_stays():
    # A made-up key: no such key exists.
    body = "\n".join(["MIIabc+/" * 8] * 3 + ["abcd=="])
    header, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    key = f"{header}\n{body}\n{end}"
    assert secrets.find_secrets(f"see {key} here") == [("pem", 4, 4 + len(key))]
    unfinished = f"{header}\n{body[:-7]}"
    assert secrets.find_secrets(f"{unfinished}\nand so the text goes on") == [("pem", 0, len(unfinished))]
    assert secrets.find_secrets(f"{header} is how every such file begins and then it goes on for long") == []


def test_long_texts_take_linear_time():
    started = time.process_time()
    for made_up in ("-eyJ", "eyJaaaaaaaaaaa.", "-----BEGIN ", "token:", "AKIA", "xoxb-", "ghp_", "secret = "):
        secrets.find_secrets(made_up * (1_000_000 // len(made_up)))
    assert time.process_time() - started < 30


def base_by_hand(text: str) -> list[tuple[str, int, int]]:
    """The base kinds, one character at a time."""
    found, word = [], string.ascii_letters + string.digits + "+/_.=-"
    lower = "".join(c.lower() if c in string.ascii_letters else c for c in text)

    def run(at: int, allowed: str) -> int:
        while at < len(text) and text[at] in allowed:
            at += 1
        return at

    at = 0
    while at < len(text):
        name = next((n for n in ("password", "passwd", "secret", "token", "api_key", "apikey") if lower.startswith(n, at)), None)
        end = None
        if name:
            here = at + len(name)
            here += text[here : here + 1] in ("'", '"')
            here = run(here, " ")
            if text[here : here + 1] in (":", "="):
                here = run(here + 1, " ")
                here += text[here : here + 1] in ("'", '"')
                end = run(here, word)
        if end is not None and end > here:
            if end - here >= 12:
                found.append((at, 0, "assign", end))
            at = end
        else:
            at += 1
    for order, kind, prefix, allowed, least in ((1, "access", "AKIA", string.ascii_uppercase + string.digits, 18), (2, "hex", "", "0123456789abcdef", 16)):
        at = 0
        while at < len(text):
            end = run(at + len(prefix), allowed) if text.startswith(prefix, at) else at
            if end > at + len(prefix):
                if end - at >= least:
                    found.append((at, order, kind, end))
                at = end
            else:
                at += 1
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_base_kinds_equal_a_scan_by_characters(spark, tmp_path):
    rng = random.Random(8)
    # Pieces of made-up credentials.
    pieces = ["token", "Secret", "API_key", "password", ":", "=", " ", "'", '"', "AKIA", "A1B2C3D4E5F6G7H8", "0123456789abcdef", "abcdefghijkl", "é", "\n", "x.y-z"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 25))) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["spans"] or [] for r in secrets.scan_secrets(docs, str(tmp_path / "ledger")).collect()}
    hits = 0
    for i, text in enumerate(texts):
        base = [tuple(s) for s in found[i] if s["kind"] in secrets.BASE_KINDS]
        assert base == base_by_hand(text)
        hits += len(base)
    assert hits > 100
