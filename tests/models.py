"""Plain sequential models: one request or change at a time, as the source's procedures ran."""

from __future__ import annotations

import json


def reserve_one_at_a_time(requests, tickets, flights, planes, passengers, as_stored=False):
    """Statuses and ticket ids of the seat procedure called once per request in request_id order, or as stored."""
    cap_of_plane = {p["id"]: p["capacity"] for p in planes}
    flight_plane = {f["id"]: f["plane_id"] for f in flights}
    passenger_ids = {p["id"] for p in passengers}
    occupied = {}
    seats = set()
    seen_tickets = set()
    for t in tickets:
        if t["id"] in seen_tickets:
            continue
        seen_tickets.add(t["id"])
        if t["flight_id"] is not None:
            occupied[t["flight_id"]] = occupied.get(t["flight_id"], 0) + 1
            if t["seat_number"] is not None:
                seats.add((t["flight_id"], t["seat_number"]))
    next_id = max([t["id"] for t in tickets], default=0) + 1
    out = {}
    once = {r["request_id"]: r for r in requests}.values()
    for r in once if as_stored else sorted(once, key=lambda r: r["request_id"]):
        fid, pid, seat, price = r["flight_id"], r["passenger_id"], r["seat_number"], r["price"]
        plane = flight_plane.get(fid) if fid is not None else None
        cap = cap_of_plane.get(plane) if plane is not None else None
        occ = occupied.get(fid, 0)
        taken = fid is not None and seat is not None and (fid, seat) in seats
        valid = (
            (fid is None or fid in flight_plane)
            and (pid is None or pid in passenger_ids)
            and seat is not None
            and len(seat) <= 10
            and price is not None
        )
        if cap is not None and occ >= cap:
            out[r["request_id"]] = ("full", None)
        elif taken:
            out[r["request_id"]] = ("seat_taken", None)
        elif not valid:
            out[r["request_id"]] = ("invalid", None)
        else:
            out[r["request_id"]] = ("accepted", next_id)
            next_id += 1
            if fid is not None:
                occupied[fid] = occ + 1
                seats.add((fid, seat))
    return out


def apply_one_at_a_time(changes, airports, flights):
    """Snapshot and audit rows of applying the change feed in seq order with a row trigger."""
    used = {f["departure_airport"] for f in flights} | {f["arrival_airport"] for f in flights}
    used.discard(None)
    snap = {a["id"]: (a["name"], a["city"], a["country"]) for a in airports}
    audit = []

    def image(i, row):
        return json.dumps({"id": i, "name": row[0], "city": row[1], "country": row[2]}, sort_keys=True)

    def ok(c):
        return all(c[k] is not None and len(c[k]) <= 100 for k in ("name", "city", "country"))

    for c in sorted({c["seq"]: c for c in changes}.values(), key=lambda c: c["seq"]):
        op, i = c["op"], c["id"]
        row = (c["name"], c["city"], c["country"])
        if op == "INSERT" and ok(c) and i not in snap:
            snap[i] = row
            audit.append((c["seq"], "INSERT", None, image(i, row), c))
        elif op == "UPDATE" and ok(c) and i in snap:
            audit.append((c["seq"], "UPDATE", image(i, snap[i]), image(i, row), c))
            snap[i] = row
        elif op == "DELETE" and i not in used and i in snap:
            audit.append((c["seq"], "DELETE", image(i, snap.pop(i)), None, c))
    rows = [
        (n + 1, "airports", op, c["changed_at"], c["changed_by"], old, new)
        for n, (_, op, old, new, c) in enumerate(audit)
    ]
    return snap, rows
