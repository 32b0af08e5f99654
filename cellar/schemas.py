"""Record schemas, stored qualifiers and column families.

The wine and census records are fixed positional schemas: a job line is the
fields below joined by commas, in this order.
"""

from __future__ import annotations

# Wine record fields in line order (position 0 first).
WINE_FIELDS = [
    "type", "region", "alc", "m_acid", "ash", "alc_ash", "mgn", "t_phenols",
    "flav", "nonflav_phenols", "proant", "col", "hue", "od280od315", "proline",
]
WINE_MEASURES = WINE_FIELDS[2:]
WINE_TYPES = ["type_1", "type_2", "type_3"]

# Census record fields in line order (position 0 first).
ADULT_FIELDS = [
    "age", "workclass", "fnlwgt", "education", "education_num",
    "marital_status", "relationship", "race", "sex", "capital_gain",
    "capital_loss", "hours_per_week", "native_country",
]
ADULT_INT_FIELDS = ["age", "fnlwgt", "education_num", "capital_gain",
                    "capital_loss", "hours_per_week"]
ADULT_TEXT_FIELDS = [f for f in ADULT_FIELDS if f not in ADULT_INT_FIELDS]

# Census record fields of a delivered record, which also carries the two
# fields that job lines lack.
ADULT_RECORD_FIELDS = [
    "age", "workclass", "fnlwgt", "education", "education_num",
    "marital_status", "occupation", "relationship", "race", "sex",
    "capital_gain", "capital_loss", "hours_per_week", "native_country",
    "salary_range",
]

# Stored qualifier of each census field in the keyed table.
ADULT_QUALIFIERS = {
    "age": "age",
    "workclass": "workingClass",
    "fnlwgt": "fnlwgt",
    "education": "education",
    "education_num": "educationNum",
    "marital_status": "maritalStatus",
    "relationship": "relationship",
    "race": "race",
    "sex": "sex",
    "capital_gain": "capitalGain",
    "capital_loss": "capitalLoss",
    "hours_per_week": "hoursPerWeek",
    "native_country": "nativeCountry",
}

# Column families of the wine keyed table when it is split vertically.
WINE_Q1_FIELDS = ["type", "region", "flav"]
WINE_VERTICAL_FAMILIES = {f: ("q1" if f in WINE_Q1_FIELDS else "others")
                          for f in WINE_FIELDS}
WINE_PLAIN_FAMILIES = {f: "all" for f in WINE_FIELDS}
WINE_TABLE_FAMILIES = ("q1", "others")

DELIVERY_COLUMNS = ["seq_no", "run_id", "run_pos", "emitted_at"]
CELL_COLUMNS = ["row_key", "family", "qualifier", "value", "version"]
