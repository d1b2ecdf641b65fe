"""aerobook: airline booking analytics on Spark DataFrames.

The library covers the booking model's nine tables (airports, airlines,
planes, flights, passengers, tickets, baggage, discounts, audit_log):
validated loading, integrity checks, traffic and occupancy reports, flight
search, batch and streaming seat reservation and booking, discount
generation, audited airport changes and seeded synthetic data.

Operators take DataFrames and return DataFrames; the functions in
``aerobook.jobs`` bind them to a folder of tables.
"""

__version__ = "0.1.0"
