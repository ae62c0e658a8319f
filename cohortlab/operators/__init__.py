"""DataFrame operators over the event log, the user table and the currency table."""
