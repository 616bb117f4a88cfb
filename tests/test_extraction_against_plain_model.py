"""Report extraction against plain Python, on all rows."""

import pytest

from rockledger.plans import queries as q
from tests import plain_model as pm


@pytest.mark.parametrize("sf", ["sf_mid"])
def test_licence_blocks(spark, sf, request):
    root = request.getfixturevalue(sf)
    texts = pm.assembled_reports(root)
    got_text = {r["doc_id"]: r["text"] for r in q.assemble_licence_reports(spark, root).collect()}
    assert got_text == texts
    want = {(doc, i + 1): blk for doc, t in texts.items() for i, blk in enumerate(pm.licence_blocks(t))}
    got = {(r["doc_id"], r["block_no"]): (r["licence_id"], r["uwi"], r["raw_block"])
           for r in q.extract_licence_records(spark, root).collect()}
    assert got == want
