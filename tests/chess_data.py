"""Builders for synthetic game records and API responses."""

import json
from datetime import datetime

API_BASE_URL = "https://api.example.test/pub"


def game(white="ann", black="bob", moves="1. e4 e5 2. Nf3 1-0", **tag_overrides):
    """Build one PGN record, omitting any tag set to None."""
    tags = {
        "Event": "Test",
        "White": white,
        "Black": black,
        "Date": "2022.05.03",
        "EndTime": "9:05:07 PDT",
    }
    tags |= {"TimeControl": "600", "Result": "1-0"} | tag_overrides
    return (
        "".join(
            f'[{name} "{value}"]\n' for name, value in tags.items() if value is not None
        )
        + f"\n{moves}\n\n"
    )


def responses(*entries):
    """Build `api_responses` rows with sequential IDs from (path, body) or (path, body, status) tuples."""
    rows = []
    for response_id, (path, body, *status) in enumerate(entries, start=1):
        body_text = json.dumps(body) if isinstance(body, dict) else body
        rows.append(
            (
                response_id,
                f"{API_BASE_URL}/{path}",
                *(status or [200]),
                body_text,
                datetime(2022, 1, 1),
            )
        )
    return rows
