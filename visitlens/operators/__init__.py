"""DataFrame operators over sessions and the export."""
