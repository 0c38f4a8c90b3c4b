"""CSV import: text kept to the character, and records that don't fit set aside whole."""

from __future__ import annotations

from basketlens.sources.csv_import import import_csv_feeds
from basketlens.sources.results import load_result

# Columns in another order than declared; made-up records with a wrong type, too few and too many fields.
PRODUCTS = '''COMMODITY_DESC,PRODUCT_ID,MANUFACTURER,DEPARTMENT,BRAND,SUB_COMMODITY_DESC,CURR_SIZE_OF_PRODUCT
" two
lines ""quoted"", é",1,7,"",,a\\b, 12 OZ
TEA,n/a,7,X,Y,Z,1
TEA,2,7
TEA,3,7,X,Y,Z,1,more
TEA,4,7,X,Y,Z,1
TEA,4,7,X,Y,Z,1
'''


def test_records_are_loaded_or_set_aside(spark, tmp_path):
    (tmp_path / "product.csv").write_text(PRODUCTS, encoding="utf-8")
    for _ in range(2):  # a rerun replaces
        counts = import_csv_feeds(spark, {"product": str(tmp_path / "product.csv")}, f"{tmp_path}/tables").collect()
        assert [tuple(r) for r in counts] == [("product", 6, 3, 3, 1)]
        loaded = sorted(map(tuple, load_result(spark, f"{tmp_path}/tables", "product").collect()))
        tea = (4, 7, "X", "Y", "TEA", "Z", "1")
        assert loaded == [(1, 7, "", None, ' two\nlines "quoted", é', "a\\b", " 12 OZ"), tea, tea]
        rejected = load_result(spark, f"{tmp_path}/tables", "rejected_records").collect()
        assert sorted(map(tuple, rejected)) == [("product", "TEA,2,7"), ("product", "TEA,3,7,X,Y,Z,1,more"), ("product", "TEA,n/a,7,X,Y,Z,1")]
