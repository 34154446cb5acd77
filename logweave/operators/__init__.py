"""DataFrame operators: parsing, reports over lines, records and events."""
