"""The cumulative star schema: loading, validation, repairs and published views."""
