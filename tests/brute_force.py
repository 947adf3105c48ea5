"""Plain-Python statements of the broker export and quote sheet rules, row by row.

Used only by tests, on small tables, to check the Spark jobs against an
independent, direct reading of the rules.
"""

from __future__ import annotations

import datetime as dt
import re
from zoneinfo import ZoneInfo

HEADER = ("Stan;Papier;Giełda;K/S;Liczba zlecona;Liczba zrealizowana;Limit ceny;Walute;"
          "Limit aktywacji;Data zlecenia")
STATUS = {"przyjęte": "Pending", "zamknięte": "Closed", "zrealizowane": "Filled",
          "anulowane": "Cancelled", "odrzucone": "Rejected"}
SIDE = {"K": "Buy", "S": "Sell"}
DECIMAL = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)")
INTEGER = re.compile(r"[+-]?\d+")
LOCAL = re.compile(r"(\d{1,2})\.(\d{1,2})\.(\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2})")
WARSAW = ZoneInfo("Europe/Warsaw")
# Characters with the Unicode White_Space property.
WHITE_SPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
               "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")


UTC = dt.timezone.utc


def ustrip(text: str) -> str:
    return text.strip(WHITE_SPACE)


def decode(content: bytes) -> tuple[str, str]:
    if content.startswith(b"\xef\xbb\xbf"):
        return "utf-8", content[3:].decode("utf-8")
    chars = []
    for b in content:
        try:
            chars.append(bytes([b]).decode("cp1250"))
        except UnicodeDecodeError:
            chars.append(chr(b))
    return "windows-1250", "".join(chars)


def split_fields(line: str) -> list[str]:
    fields, cur, quoted, i = [], [], False, 0
    if '"' not in line:
        return line.split(";")
    while i < len(line):
        ch = line[i]
        if quoted:
            if ch == '"' and i + 1 < len(line) and line[i + 1] == '"':
                cur.append('"')
                i += 1
            elif ch == '"':
                quoted = False
            else:
                cur.append(ch)
        elif ch == '"' and not cur:
            quoted = True
        elif ch == ";":
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
        i += 1
    fields.append("".join(cur))
    return fields


def local_to_utc(text: str):
    m = LOCAL.fullmatch(text)
    if not m:
        return None, None, "format"
    d, mo, y, h, mi, s = map(int, m.groups())
    try:
        local = dt.datetime(y, mo, d, h, mi, s)
    except ValueError:
        return None, None, "format"
    candidates = []
    for fold in (0, 1):
        aware = local.replace(tzinfo=WARSAW, fold=fold)
        back = aware.astimezone(UTC).astimezone(WARSAW).replace(tzinfo=None)
        if back == local:
            candidates.append(aware.astimezone(UTC))
    if not candidates:
        return local, None, "gap"
    if len({c for c in candidates}) > 1:
        return local, None, "overlap"
    return local, candidates[0].replace(tzinfo=None), None


def check_line(fields: list[str]) -> dict:
    out = {"reason": None}
    if len(fields) != 10:
        out["reason"] = "fields"
        return out
    status, symbol, exchange, side, qty, filled, price, currency, activation, when = fields
    order_type = "StopLimit" if activation != "" else ("Limit" if price != "" else None)
    order_side = SIDE.get(ustrip(side).upper())
    q = int(ustrip(qty)) if INTEGER.fullmatch(ustrip(qty)) else None
    f = int(ustrip(filled)) if INTEGER.fullmatch(ustrip(filled)) else None
    ptext = ustrip(price).replace(",", ".")
    ftext = ustrip(filled).replace(",", ".")
    price_valid = price == "" or bool(DECIMAL.fullmatch(ptext))
    price_value = float(ptext) if price != "" and DECIMAL.fullmatch(ptext) else None
    commission = None
    if DECIMAL.fullmatch(ptext) and DECIMAL.fullmatch(ftext):
        fee = float(ptext) * float(ftext) * 0.039
        commission = 5.0 if fee < 5.0 else fee
    canonical = STATUS.get(ustrip(status).lower())
    local, instant, time_reason = local_to_utc(when)
    checks = [("order_type", order_type is None), ("side", order_side is None),
              ("quantity", q is None), ("filled_quantity", f is None), ("price", not price_valid),
              ("commission", commission is None), ("status", canonical is None),
              ("time", instant is None)]
    out.update(instrument=symbol, order_type=order_type, order_side=order_side, quantity=q,
               filled_quantity=f, price=price_value, commission=commission, status=canonical,
               submission_time=instant, currency=currency, exchange=exchange,
               local_time=local, time_reason=time_reason, price_valid=price_valid)
    for name, failed in checks:
        if failed:
            out["reason"] = name
            break
    return out


def exports(rows) -> tuple[list, list, list]:
    """(inventory, lines, rejects) for rows of (path, content)."""
    inventory, lines, rejects = [], [], []
    for path, content in rows:
        encoding, text = decode(bytes(content))
        raw = [x[:-1] if x.endswith("\r") else x for x in text.split("\n")]
        header = raw.index(HEADER) + 1 if HEADER in raw else None
        account = path.split("/")[-2]
        data, bad = 0, 0
        if header is None:
            rejects.append((path, None, "no_header", None))
        else:
            for no, x in enumerate(raw, start=1):
                if no <= header:
                    continue
                line = ustrip(x.replace("\u00a0", " "))
                if not line:
                    continue
                data += 1
                checked = check_line(split_fields(line))
                checked.update(path=path, line_no=no, line=line, account=account)
                lines.append(checked)
                if checked["reason"]:
                    bad += 1
                    rejects.append((path, no, checked["reason"], line))
        inventory.append((path, account, encoding, header, data, bad,
                          header is not None and bad == 0))
    return inventory, lines, rejects


# The quote sheet columns: English name, Polish name, kind of value.
QUOTE_COLUMNS = [
    ("date", "Data", "date"), ("instrument", "Nazwa", "text"), ("isin", "ISIN", "text"),
    ("currency", "Waluta", "text"), ("opening_price", "Kurs otwarcia", "decimal"),
    ("max_price", "Kurs max", "decimal"), ("min_price", "Kurs min", "decimal"),
    ("closing_price", "Kurs zamknięcia", "decimal"), ("change", "Zmiana", "decimal"),
    ("volume", "Wolumen", "integer"), ("transaction_number", "Liczba Transakcji", "integer"),
    ("turnover", "Obrót", "decimal"), ("open_position_number", "Liczba otwartych pozycji", "integer"),
    ("open_positions_value", "Wartość otwartych pozycji", "decimal"),
    ("nominal_price", "Cena nominalna", "decimal"),
]


def _valid(cell, kind) -> bool:
    if kind == "text":
        return True
    if cell is None:
        return False
    if kind == "decimal":
        return bool(DECIMAL.fullmatch(cell))
    if kind == "integer":
        return bool(INTEGER.fullmatch(cell)) and -2**63 <= int(cell) < 2**63
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", cell):
        return False
    try:
        dt.date.fromisoformat(cell)
        return True
    except ValueError:
        return False


def quote_books(rows) -> tuple[list, list]:
    """(inventory, quotes) for rows of (workbook, sheet, row_no, cells)."""
    books = {}
    for workbook, sheet, row_no, cells in rows:
        books.setdefault(workbook, []).append((sheet, row_no, cells))
    inventory, quotes = [], []
    for workbook, book in books.items():
        sheet_rows = [(n, c) for s, n, c in book if s == "Worksheet"]
        if not sheet_rows:
            inventory.append((workbook, False, None, 0, 0, False))
            continue
        header = next((c for n, c in sheet_rows if n == 0), [])
        pos = {}
        for en, pl, _ in QUOTE_COLUMNS:
            pos[en] = next((i for i, c in enumerate(header) if c in (pl, en)), None)
        missing = [en for en, _, _ in QUOTE_COLUMNS if pos[en] is None]
        data = [(n, c) for n, c in sheet_rows if n >= 1]
        bad = 0
        typed = []
        for n, cells in data:
            def cell(en):
                i = pos[en]
                return cells[i] if i is not None and i < len(cells) else None
            ok = all(_valid(cell(en), kind) for en, _, kind in QUOTE_COLUMNS)
            if not missing and not ok:
                bad += 1
            if not missing and ok:
                typed.append((workbook, n, dt.date.fromisoformat(cell("date")),
                              cell("instrument") or "", float(cell("opening_price")),
                              float(cell("max_price")), float(cell("min_price")),
                              float(cell("closing_price")), int(cell("volume")),
                              int(cell("transaction_number")), int(cell("open_position_number"))))
        loads = not missing and bad == 0
        inventory.append((workbook, True, missing, len(data), bad if not missing else 0, loads))
        if loads:
            quotes.extend(typed)
    return inventory, quotes


def _r0(x):
    return None if x is None else float(round(x)) + 0.0


def _r2(x):
    return None if x is None else _r0(x * 100) / 100


def upside_rows(targets, quotes, budget=10000.0, rate=0.039, minimum=5.0):
    """Upside rows (instrument, net_profit, pct_change, upside, actual_price, quantity,
    created_by, created_at) of targets against the latest session of canonical quotes."""
    session = max((q[2] for q in quotes), default=None)
    closes = {}
    for q in quotes:
        if q[2] == session:
            closes.setdefault(q[3], []).append(q[7])
    out = []
    for instrument, upside, by, at in targets:
        for price in closes.get(instrument, [None]):
            qty = _r0(budget / price) if price not in (None, 0) else None
            pv = _r2(qty * price) if qty is not None else None
            sv = _r2(qty * upside) if qty is not None and upside is not None else None

            def fee(v):
                if v is None:
                    return None
                return _r2(v * rate) if v * rate > minimum else _r2(minimum)
            cb = _r2(pv + fee(pv)) if pv is not None else None
            npr = _r2(sv - fee(sv)) if sv is not None else None
            tb = _r2(npr - cb) if None not in (npr, cb) else None
            ta = _r2(tb * 0.19) if tb is not None else None
            net = _r0(npr - cb - ta) if None not in (npr, cb, ta) else None
            pct = _r2((tb / cb) * 100) if tb is not None and cb not in (None, 0) else None
            out.append((instrument, net, pct, upside, price, qty, by, at))
    return out
