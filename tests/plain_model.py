"""A plain-Python model of the warehouse's core rules, record by record.

Used by the tests as a brute-force check of the Spark jobs on small inputs:
it follows the written rules directly (json, hashlib, datetime) with no
Spark involved.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import re
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

REGISTRY_COLS = ["licence", "location", "well_name", "uwi", "company", "field", "pool",
                 "unit", "multi", "status", "status_date", "uwi_status", "uwi_date"]


def rows(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def canonical(obj) -> str:
    return json.dumps(obj, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def sha(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


def _first_copies(items):
    """items: (order_key, payload_obj, extra); keep first per hash."""
    out = {}
    for key, obj, extra in sorted(items, key=lambda x: x[0]):
        p = canonical(obj)
        h = sha(p)
        if h not in out:
            out[h] = (p, obj, extra)
    return out


def ingest_spills(root):
    items = []
    for f in rows(root, "spill_files"):
        try:
            body = json.loads(f["body"])
        except ValueError:
            continue
        if not isinstance(body, list):
            continue
        for pos, el in enumerate(body):
            if isinstance(el, dict):
                items.append(((f["file_name"], pos), el, f["file_name"]))
    return _first_copies(items)


def ingest_wells(root):
    items = []
    for f in rows(root, "licence_files"):
        try:
            body = json.loads(f["body"])
        except ValueError:
            continue
        if not isinstance(body, dict):
            continue
        for pos, el in enumerate(body.get("well_licences") or []):
            if isinstance(el, dict):
                items.append(((f["file_name"], pos), el, f["file_name"]))
    return _first_copies(items)


def ingest_registry(root):
    items = []
    for r in rows(root, "registry_rows"):
        obj = {c: r[c] for c in REGISTRY_COLS if r[c] is not None}
        items.append(((r["source_file"], r["row_id"]), obj, r))
    return _first_copies(items)


def parse_date(text):
    if not text:
        return None
    s = text.strip()
    for fmt in ("%d-%b-%y", "%d-%B-%y", "%Y-%m-%d"):
        try:
            return dt.datetime.strptime(s, fmt).date()
        except ValueError:
            continue
    return None


def money(v):
    """decimal(10,2) half up of a JSON value; absent, null or non-numeric -> 0."""
    if v is None or isinstance(v, bool):
        return Decimal("0.00")
    try:
        d = Decimal(str(v).strip())
    except Exception:
        return Decimal("0.00")
    if not d.is_finite():
        return Decimal("0.00")
    return d.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v)


def silver_spills(root):
    out = {}
    for h, (p, obj, _) in ingest_spills(root).items():
        out[h] = {
            "spill_no": text(obj.get("spill_no")),
            "spill_date": parse_date(text(obj.get("spill_date"))),
            "company": text(obj.get("company")),
            "oil": money(obj.get("oil_vol")),
            "sw": money(obj.get("sw_vol")),
            "other": money(obj.get("other_vol")),
            "recovered": money(obj.get("recovered_vol")),
            "area": money(obj.get("total_area")),
            "off": money(obj.get("off_lease_area")),
        }
    return out


def round_half_up(x: Decimal, places: int) -> Decimal:
    return x.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


def company_kpi(root, wells_by_licensee):
    """Headline KPI from the model's spills and a list of (licensee, licence_id, uwi).

    wells_by_licensee comes from the Spark approval fact, so this checks the
    spill side, the alias remap and the KPI arithmetic.
    """
    aliases = {r["alias"]: r["legal_name"] for r in rows(root, "company_aliases")}
    spills = silver_spills(root)
    names = {}
    for lic, _, _ in wells_by_licensee:
        if lic is not None and lic.strip(" ") != "":
            names.setdefault(lic, 1)
    for s in spills.values():
        c = s["company"]
        if c is not None and c.strip(" ") != "":
            names.setdefault(c, 2)
    display = {n: aliases.get(n, n) for n in names}

    def target(name):
        d = display[name]
        return d if d != name and d in names else name

    appr = {}
    for lic, licence_id, uwi in wells_by_licensee:
        if lic in names:
            a = appr.setdefault(lic, (set(), set()))
            a[0].add(licence_id)
            a[1].add(uwi)
    spl = {}
    for s in spills.values():
        c = s["company"]
        if c not in names:
            continue
        t = target(c)
        a = spl.setdefault(t, {"nos": set(), "oil": Decimal(0), "sw": Decimal(0), "other": Decimal(0),
                               "rec": Decimal(0), "area": Decimal(0), "off": set()})
        a["nos"].add(s["spill_no"])
        for k, src in (("oil", "oil"), ("sw", "sw"), ("other", "other"), ("rec", "recovered"), ("area", "area")):
            a[k] += s[src]
        if s["off"] > 0:
            a["off"].add(s["spill_no"])
    out = {}
    for name, (lics, uwis) in appr.items():
        sp = spl.get(name)
        n_spills = len({x for x in sp["nos"] if x is not None}) if sp else 0
        ratio = round_half_up(Decimal(n_spills) / Decimal(len(lics)), 2) if sp else None
        total = (sp["oil"] + sp["sw"] + sp["other"]) if sp else Decimal(0)
        rec = sp["rec"] if sp else Decimal(0)
        pct = round_half_up(rec * 100 / total, 1) if total > 0 else Decimal("0.0")
        out[display[name]] = {
            "total_approvals": len(lics),
            "unique_wells": len(uwis),
            "total_spills": n_spills,
            "spill_to_approval_ratio": ratio,
            "total_oil_spilled_bbl": sp["oil"] if sp else Decimal("0.00"),
            "recovery_pct": pct,
            "off_lease_spills": len({x for x in sp["off"] if x is not None}) if sp else 0,
        }
    return out


# ---- approval reports --------------------------------------------------------

def assembled_reports(root):
    pages = {}
    for r in rows(root, "licence_pages"):
        pages.setdefault(r["doc_id"], []).append(r)
    out = {}
    for doc, ps in pages.items():
        used = [p["text"] for p in sorted(ps, key=lambda p: p["page_no"]) if p["text"] and p["text"].strip()]
        out[doc] = re.sub(r"\s+", " ", "\n".join(used)).strip()
    return out


def licence_blocks(text):
    starts = [m.start() for m in re.finditer(r"\b\d{5}\b", text)]
    blocks = []
    for i, s in enumerate(starts):
        block = text[s:starts[i + 1] if i + 1 < len(starts) else len(text)].strip()
        lic = re.search(r"\b\d{5}\b", block)
        uwi = re.search(r"\d{3}\.\d{2}-\d{2}-\d{3}-\d{2}W1\.\d{2}", block)
        if lic:
            blocks.append((lic.group(0), uwi.group(0) if uwi else None, block))
    return blocks
