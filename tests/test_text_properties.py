"""The Spark header-name expression and its Python twin agree on any text."""

from hypothesis import given, settings
from hypothesis import strategies as st

from tillroll.functions.text import fold_accents_py, header_name, header_name_py

# Made-up header texts: letters, digits, spaces, dashes, underscores and symbols.
HEADERS = st.text(alphabet=st.sampled_from(list("aBcZé 9-_&?./\t")), max_size=20)


@settings(max_examples=60, deadline=None)
@given(st.lists(HEADERS, min_size=1, max_size=30))
def test_header_name_twins_agree(spark, headers):
    df = spark.createDataFrame([(h,) for h in headers], "h string")
    got = [r[0] for r in df.select(header_name(df.h)).collect()]
    assert got == [header_name_py(h) for h in headers]


def test_header_examples():
    assert header_name_py(" Check ID ") == "check_id"
    assert header_name_py("Sale Time - Exact") == "sale_time_exact"
    assert header_name_py("Is Beverage on Check?") == "is_beverage_on_check"
    assert header_name_py("A & B") == "a__b"


def test_fold_accents_examples():
    assert fold_accents_py("Food > Entrée") == "Food > Entree"
    assert fold_accents_py("Straße") == "Strae"
    assert fold_accents_py(None) == "nan"
