"""Sample row builders for tests. All dealers, cars, pages and requests are synthetic."""

from datetime import date, datetime, timedelta

import numpy as np
from forecourt.schemas import LABELLED_FIELDS

ALLOWED_VALUES = {
    "transmission": ["Manual", "Automatic", "Other"],
    "body": ["Saloon", "MPV", "Other"],
    "fuel": ["Diesel", "Petrol", "Other"],
    "color": ["Blue", "White"],
}
ATTRIBUTES = (
    "Manual",
    "1.6L",
    "MPV",
    "Diesel",
    "5 Doors",
    "52 mpg",
    "2 Owners",
    "Blue",
    "200",
    "NCT June 2023",
)
LABELLED = (
    "AB Wheels",
    "Northmoor",
    "ALDER k20 Tourer",
    "2017",
    "81,500 km",
    "Updated: 3 days ago",
    "€12,950",
)


def make_listing_html(
    attributes: tuple[str, ...] = ATTRIBUTES, **overrides: str
) -> str:
    """Build the HTML of a listing page that ``PARSER`` can parse."""
    fields = dict(zip(LABELLED_FIELDS, LABELLED)) | overrides
    lines = [f"<p id={field}>{text}</p>" for field, text in fields.items()]
    return "\n".join(
        ["<main>", *lines, *(f"<li>{value}</li>" for value in attributes), "</main>"]
    )


def make_fetch_row(page_id: int, end_time: str, **overrides: object) -> dict:
    """Build a response or fetch log row for a successful request, using ``end_time`` as the batch start time."""
    end_ts = datetime.fromisoformat(end_time)
    timestamps = {
        "script_start_ts": end_ts,
        "request_start_ts": end_ts - timedelta(seconds=1),
        "request_end_ts": end_ts,
    }
    return {
        "page_id": page_id,
        **timestamps,
        "hit_firewall": False,
        "page_exists": True,
        **overrides,
    }


def make_raw_row(
    page_id: int, day: str, ingestion_time: str | None = None, **overrides: str | None
) -> dict:
    ingested_at = datetime.fromisoformat(ingestion_time or f"{day} 10:00")
    return {
        "page_id": page_id,
        "download_date": day,
        "ingested_at": ingested_at,
        "dealer": "AB Wheels",
        **overrides,
    }


def make_listing(page_id: int, day: str = "2022-09-05", **overrides: object) -> dict:
    defaults = {
        "make": "Alder",
        "model": "k20",
        "vehicle_year": 2017.0,
        "mileage": 80_000.0,
        "price": 10_000.0,
    }
    return {
        "page_id": page_id,
        "download_date": date.fromisoformat(day),
        **defaults,
        **overrides,
    }


def generate_listings(size: int, seed: int = 0) -> list[dict]:
    """Generate listings whose log price depends on segment, age and mileage.

    Missing values appear in every representation: null, NaN, zero and placeholder strings.
    """
    rng = np.random.default_rng(seed)
    segments = {
        ("Alder", "k20"): 9.6,
        ("Alder", "009"): 10.4,
        ("Birch", "k20"): 10.0,
        ("Cedar", 'GT, 17"'): 11.0,
    }
    rows = []
    for page_id in range(size):
        (make, model), base_log_price = list(segments.items())[min(page_id % 6, 3)]
        age = float(rng.integers(0, 15))
        mileage = float(int((age + 0.5) * rng.uniform(9000, 24_000)))
        log_price = base_log_price - 0.1 * age - 1e-6 * mileage + rng.normal(0, 0.05)
        rows.append(
            make_listing(
                page_id,
                make=make,
                model=model if page_id % 97 else "None",
                vehicle_year=2022 - age if page_id % 41 else None,
                mileage=mileage if page_id % 13 else 0.0,
                price=float(np.exp(log_price)) if page_id % 23 else float("nan"),
                engine=float(rng.choice([1.2, 1.6, 2.0, np.nan])),
                owners=1.0,
                tax=float(rng.integers(17, 60) * 10),
                transmission=str(rng.choice(["Manual", "Automatic", ""])),
                fuel=str(rng.choice(["Diesel", "Petrol"])),
                color="Blue",
                nct_month=str(rng.choice(["June", "March", "Sept", "nan"])),
                nct_year=2023.0,
            )
        )
    return rows
