"""Schemas for all input tables. The tables are raw exports, so dates are unparsed strings."""

# Each of these ten biopsy measures is reported as a mean, a standard error and a worst value.
BIOPSY_MEASURES = (
    "radius",
    "texture",
    "perimeter",
    "area",
    "smoothness",
    "compactness",
    "concavity",
    "concave_points",
    "elongation",
    "fractal_dimension",
)
BIOPSY_MEASUREMENTS = tuple(
    f"{measure}_{stat}"
    for stat in ("mean", "se", "worst")
    for measure in BIOPSY_MEASURES
)

_READING_SCHEMA = (
    "reading_id bigint, station_id bigint, date_time string, season int, holiday int, "
    "workingday int, weather int, air_temp double, atemp double, humidity int, windspeed double"
)
_PASSENGER_SCHEMA = (
    "pclass int, full_name string, sex string, age double, sibsp int, parch int, "
    "ticket string, fare double, cabin string, embarked string"
)

# Tables with free-text name columns, which may contain line breaks.
FREE_TEXT_TABLES = ("products", "shops", "passengers_train", "passengers_test")

SCHEMAS = {
    "daily_sales": (
        "sale_date string, date_block_num int, shop_id bigint, item_id bigint, "
        "item_price double, item_cnt_day double"
    ),
    "products": "item_id bigint, item_name string, item_category_id bigint",
    "shops": "shop_id bigint, shop_name string",
    "forecast_pairs": "pair_id bigint, shop_id bigint, item_id bigint",
    "rentals_train": f"{_READING_SCHEMA}, casual int, registered int, total_count int",
    "rentals_test": _READING_SCHEMA,
    "biopsies": (
        "sample_id bigint, diagnosis string, "
        + ", ".join(f"{name} double" for name in BIOPSY_MEASUREMENTS)
    ),
    "players": (
        "userid bigint, gate_version string, sum_gamerounds bigint, "
        "retention_1 boolean, retention_7 boolean"
    ),
    "promo_weeks": (
        "location_id bigint, market_id bigint, market_size string, store_age int, "
        "promotion int, week_no int, sales_in_thousands double"
    ),
    "loans": (
        "loan_id string, loan_status string, principal int, terms int, effective_date string, "
        "due_date string, paid_off_time string, past_due_days double, age int, "
        "education string, gender string"
    ),
    "passengers_train": f"passenger_id bigint, survived int, {_PASSENGER_SCHEMA}",
    "passengers_test": f"passenger_id bigint, {_PASSENGER_SCHEMA}",
}
