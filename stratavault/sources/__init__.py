"""Landing feeds and lookups (readers with declared schemas) and vault/mart table storage."""
