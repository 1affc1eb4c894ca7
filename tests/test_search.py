"""Name search laws on made-up drivers."""

from paddock.plans.search import search_drivers
from paddock.sources import schemas


def _drivers(spark):
    rows = [(1, "a", None, None, ("René", "Dumas"), None, "X", None),
            (2, "b", None, None, (" Søren ", "Åberg"), None, "Y", None),
            (3, "c", None, None, ("Eli", None), None, "Z", None),
            (4, "d", None, None, ("Soren", "van  der Berg"), None, "W", None)]
    return spark.createDataFrame(rows, schemas.DRIVERS)


def test_case_accents_and_spaces_do_not_matter(spark):
    df = _drivers(spark)
    def ids(query):
        return sorted(r.driver_id for r in search_drivers(df, query).collect())

    assert ids("RENE  dumas") == [1] == ids("  rené dumas ")
    assert ids("aberg") == [2] and ids("ÅBERG") == [2]
    assert ids("soren") == [4] and ids("søren") == [2]
    assert ids("van der") == [4]
    assert ids("") == [1, 2, 3, 4]
