"""Writers for tables, bundles, run history, keyed merges and report messages."""

__all__ = [
           ]
