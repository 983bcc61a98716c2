"""Row builders for small test tables. Unspecified columns are null."""

from datetime import datetime

from curbstop.sources import feed

SURVEYED_POINT = {"x": 2000100.0, "y": 700100.0}
EDITED_AT = datetime(2020, 1, 2, 3, 4, 5, 678000)


def split(prefix, year, month, day):
    return {
        f"{prefix}_cc": year // 100 - 19,
        f"{prefix}_yy": year % 100,
        f"{prefix}_mm": month,
        f"{prefix}_dd": day,
    }


def make_meter(number, location_id, **values):
    defaults = {
        "service_type": "WA ",
        "sequence": 1,
        "status_code": "A",
        "warehouse_code": "",
    }
    return {"meter_number": number, "location_id": location_id, **defaults, **values}


def make_event(number, event_type, time_packed, day=(2023, 5, 1)):
    return {
        "meter_number": number,
        "event_type": event_type,
        "time_packed": time_packed,
        **split("event", *day),
    }


def make_feed_line(n_fields=40, **cells):
    index_by_name = {name: index for index, name in feed.FIELD_POSITIONS.items()}
    cells_by_index = {index_by_name[name]: text for name, text in cells.items()}
    return ",".join(cells_by_index.get(index, "") for index in range(n_fields))


def service(number, **values):
    defaults = {
        "radio": f"r{number}",
        "register": f"g{number}",
        "address": "12 OAK ST",
        "customer_name": "ONE",
    }
    return {
        "service_id": f"S{number}",
        "location_id": number,
        "cycle": 1,
        "sequence": 1,
        **defaults,
        **values,
    }


def device(number, **values):
    return {
        "radio": f"r{number}",
        "register": f"g{number}",
        "latitude": 35.79,
        "longitude": -78.78,
        **values,
    }


def drawn(number, **values):
    layer_fields = {
        "object_id": number,
        "global_id": f"G{number}",
        "status": 1,
        "shape": SURVEYED_POINT,
    }
    return service(number, last_edited_date=EDITED_AT) | layer_fields | values
