"""Plain-Python restatements of the ingest rules, used as independent checks."""

from __future__ import annotations

import datetime as dt
import re
import xml.etree.ElementTree as ET
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation
from html.parser import HTMLParser

DECIMAL_TEXT = re.compile(r"\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\s*")
LISTING_NEEDS = [("float", "curr_price"), ("str", "section"), ("str", "seats"), ("str", "zonedesc"), ("str", "row_desc")]
GAME_NEEDS = [("str", "event_id"), ("date", "event_date"), ("str", "description")]
HEADER_CLASS = "mod-paginator mod-results mod-results-header"


def price(text):
    if text is None or not DECIMAL_TEXT.fullmatch(text):
        return None
    try:
        d = Decimal(text.strip()).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return d if abs(d) < Decimal("1e10") else None


def _docs(body):
    root = ET.fromstring(body)
    return root.findall("./result/doc")


def _first_fields(doc):
    fields = {}
    for child in doc:
        key = (child.tag, child.get("name"))
        if key not in fields:
            fields[key] = child
    return fields


def unique_responses(rows, kind):
    seen = {}
    for r in rows:
        if r["kind"] == kind and r["response_id"] not in seen:
            seen[r["response_id"]] = r
    return list(seen.values())


def listing_ingest(rows):
    out, rejects = [], []
    for r in unique_responses(rows, "listings"):
        rid, body = r["response_id"], r["body"]
        if body is None:
            rejects.append((rid, None, r["event_id"], "failed_fetch"))
            continue
        try:
            docs = _docs(body)
        except ET.ParseError:
            rejects.append((rid, None, r["event_id"], "malformed_body"))
            continue
        k = 0
        for pos, doc in enumerate(docs):
            f = _first_fields(doc)
            if not all(key in f for key in LISTING_NEEDS):
                rejects.append((rid, pos, r["event_id"], "incomplete_document"))
                continue
            text = {name: (f[(tag, name)].text or "") for tag, name in LISTING_NEEDS}
            out.append((rid, r["event_id"], r["fetched_at"], k, price(text["curr_price"]),
                        text["section"][:63], text["seats"][:63], text["zonedesc"][:63], text["row_desc"][:63]))
            k += 1
    return out, rejects


def game_extract(rows):
    out, rejects = [], []
    for r in unique_responses(rows, "games"):
        rid, body = r["response_id"], r["body"]
        if body is None:
            rejects.append((rid, None, "failed_fetch"))
            continue
        try:
            docs = _docs(body)
        except ET.ParseError:
            rejects.append((rid, None, "malformed_body"))
            continue
        for pos, doc in enumerate(docs):
            f = _first_fields(doc)
            ok = all(key in f for key in GAME_NEEDS)
            eid = (f[("str", "event_id")].text or "") if ok else ""
            if not ok or not re.fullmatch(r"[0-9]+", eid):
                rejects.append((rid, pos, "incomplete_document"))
                continue
            date_text = (f[("date", "event_date")].text or "")
            try:
                when = dt.datetime.fromisoformat(re.sub("Z$", "", date_text))
            except ValueError:
                when = None
            arr = f.get(("arr", "ancestorGenreIds"))
            ancestors = None if arr is None else [int(s.text) for s in arr.findall("str")]
            out.append((rid, pos, r["fetched_at"], int(eid), when,
                        (f[("str", "description")].text or "")[:63], ancestors))
    return out, rejects


class _HeaderFinder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.depth = 0
        self.found = False
        self.done = False
        self.text = []

    def handle_starttag(self, tag, attrs):
        if self.done:
            return
        if tag == "div":
            if self.found:
                self.depth += 1
            elif dict(attrs).get("class") == HEADER_CLASS:
                self.found = True
                self.depth = 1

    def handle_endtag(self, tag):
        if self.found and not self.done and tag == "div":
            self.depth -= 1
            if self.depth == 0:
                self.done = True

    def handle_data(self, data):
        if self.found and not self.done and self.lasttag != "script":
            self.text.append(data)


def page_count(body):
    if body is None:
        return None
    p = _HeaderFinder()
    p.feed(body)
    p.close()
    if not p.found:
        return None
    text = "".join(p.text).strip()
    token = text.split(" ", 1)[0]
    return int(token) if re.fullmatch(r"[0-9]+", token) else None
