"""Licence block cutting on made-up report text, against plain Python."""

import regex

from rockledger.operators import reports

WORD = r"[\p{L}\p{N}_]"
NUMBER = rf"(?<!{WORD})[0-9]{{5}}(?!{WORD})"
UWI = r"[0-9]{3}\.[0-9]{2}-[0-9]{2}-[0-9]{3}-[0-9]{2}W1\.[0-9]{2}"


def _plain_blocks(doc_id, text):
    cuts = [m.start() for m in regex.finditer(NUMBER, text)]
    out = []
    for i, start in enumerate(cuts):
        end = cuts[i + 1] if i + 1 < len(cuts) else len(text)
        block = text[start:end].strip()
        uwi = regex.search(UWI, block)
        out.append((doc_id, i + 1, regex.search(NUMBER, block).group(0), uwi.group(0) if uwi else None, block))
    return out


def test_blocks_match_plain_cutting(spark):
    # Made-up report texts: a header before the first licence, adjacent
    # licence numbers, a six-digit number, numbers glued to letters (also
    # non-ASCII ones), a W4 UWI that is not read, and a text with no licence.
    texts = {
        "D1": "New Well Licence Approvals Page 1 of 2 10234 Alder Creek HZ 100.01-02-003-04W1.00 1200 "
              "10235 10236 Birch 102.05-06-007-08W4.00 Page 2 of 2 10237 Cedar",
        "D2": "123456 x10238 10239y é10240 10241é 10242_ 10243. Spruce 103.11-12-013-14W1.02",
        "D3": "no licence here 1234 12 123456",
        "D4": "10244",
    }
    df = spark.createDataFrame(list(texts.items()), "doc_id string, text string")
    got = sorted(tuple(r) for r in reports.licence_blocks(df).select(
        "doc_id", "block_no", "licence_id", "uwi", "raw_block").collect())
    expected = sorted(b for d, t in texts.items() for b in _plain_blocks(d, t))
    assert got == expected
    assert [b[2] for b in expected if b[0] == "D1"] == ["10234", "10235", "10236", "10237"]
    assert [b[2] for b in expected if b[0] == "D2"] == ["10243"]
