"""The feature vector of participants worked out by hand."""

from carespark.operators import features as FT
from carespark.operators import participants as P
from carespark.schemas import FORM_FIELD_NAMES, PARTICIPANT_RECORDS


def test_order_scores_and_indicators(spark):
    """Three participants aged 20, 30 and missing (30 after imputing 25 gives a mean of 25); all else is constant or missing."""
    forms = [{"age": 20, "sex": "male", "race": "Asian"}, {"age": 30, "sex": " Female", "race": None}, {"age": None, "sex": "male", "race": "Martian"}]
    rows = [tuple({"participant_id": n, "BMI": 27.0, **form}.get(f.name) for f in PARTICIPANT_RECORDS) for n, form in enumerate(forms)]
    cleaned = P.clean(P.normalize_records(spark.createDataFrame(rows, PARTICIPANT_RECORDS)))
    stats = FT.fit_feature_stats(cleaned)
    assert (stats.medians["age"], stats.means["age"]) == (25.0, 25.0) and stats.modes == {"race": "Asian", "sex": "Male"}
    names = FT.feature_names()
    numeric = [f for f in FORM_FIELD_NAMES if f not in ("sex", "race")]
    assert names[:13] == numeric and names[13] == "age_missing"
    assert names[-6:] == ["race_Asian", "race_Black", "race_Other", "race_White", "sex_Female", "sex_Male"]
    got = {r.participant_id: dict(zip(names, r.features, strict=True)) for r in FT.with_features(cleaned, stats).collect()}
    # Ages 20, 30, 25 have the population deviation sqrt(50 / 3).
    assert [round(got[n]["age"], 9) for n in range(3)] == [round(x / (50 / 3) ** 0.5, 9) for x in (-5, 5, 0)]
    assert all(row["BMI"] == 0.0 and row["age_missing"] == (n == 2) for n, row in got.items())
    indicators = {n: [c for c in names[-6:] if row[c] == 1] for n, row in got.items()}
    assert indicators == {0: ["race_Asian", "sex_Male"], 1: ["race_Asian", "sex_Female"], 2: ["sex_Male"]}
