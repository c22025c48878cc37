"""Names that mean one vendor, on names made up for this test."""

from bidsift.operators.aliases import vendor_aliases


def test_spellings_of_one_vendor(spark):
    rows = [
        ("Acme Pvt. Ltd.", "ACME PRIVATE LIMITED(MSE) UNDER PMA"), ("acme  pvt. ltd.", None), ("Acme Private Limited", "nan"),
        ("Under PMA", "..."), ("(x)", "Thunder PMA"), ("Ácme-7 (a) (b", None), ("ÁCME 7 B", None),
    ]
    got = {r.name: (r.vendor, r.names, r.offers) for r in vendor_aliases(
        spark.createDataFrame(rows, "vendor_name string, winner_name string")).collect()}
    acme = "ACME PVT. LTD."
    assert got == {
        acme: (acme, 3, 2), "ACME PRIVATE LIMITED": (acme, 3, 1), "ACME PRIVATE LIMITED(MSE) UNDER PMA": (acme, 3, 0),
        "UNDER PMA": ("UNDER PMA", 1, 1), "...": ("...", 1, 0), "(X)": ("(X)", 1, 1), "THUNDER PMA": ("THUNDER PMA", 1, 0),
        "ÁCME-7 (A) (B": ("ÁCME 7 B", 2, 1), "ÁCME 7 B": ("ÁCME 7 B", 2, 1),
    }
