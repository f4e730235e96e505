"""Where ticket data comes from and where reports go."""

from deskmetrics.sources.tables import (
    TICKET_COLUMNS,
    TICKET_SCHEMA,
    read_excluded_moderators,
    read_sheet_cells,
    read_tickets,
    table_path,
    ticket_stream,
)

__all__ = [
    "TICKET_COLUMNS",
    "TICKET_SCHEMA",
    "read_excluded_moderators",
    "read_sheet_cells",
    "read_tickets",
    "table_path",
    "ticket_stream",
]
