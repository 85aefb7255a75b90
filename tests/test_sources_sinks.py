"""Round trips through CSV, text lines, document collections and object listings."""

import os

import pytest
from kinship.sources import objects


def test_manifest_sees_every_object(spark, scratch_dir):
    root = os.path.join(scratch_dir, "my_bucket_root")
    names = [
        "main_net/transactions/2022-12-12/p.csv",
        "main_net/transactions/2022-12-12/_SUCCESS",
        "main_net/transactions/2022-12-11/.p.csv.tmp",
        "main_net/action_receipt_actions/2022-12-12/empty.csv",
        "top level file.txt",
    ]
    for n in names:
        os.makedirs(os.path.dirname(os.path.join(root, n)), exist_ok=True)
        with open(os.path.join(root, n), "wb") as fh:
            fh.write(b"" if "empty" in n else b"x")
    listed = objects.file_manifest(spark, root)
    assert sorted(r.path for r in listed.collect()) == sorted(names)
    tx = objects.scan_by_dates(listed, "transactions", "12122022", 1)
    assert sorted(r.path for r in tx.collect()) == ["main_net/transactions/2022-12-12/_SUCCESS", "main_net/transactions/2022-12-12/p.csv"]
    acts = objects.scan_by_dates(listed, "action_receipt_actions", "12122022", 1)
    assert [r.path for r in acts.collect()] == ["main_net/action_receipt_actions/2022-12-12/empty.csv"]
    with pytest.raises(ValueError):
        objects.scan_by_dates(listed, "other", "12122022", 1)
