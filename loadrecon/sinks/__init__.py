"""Writers: report tables, published reports, the outbox folder and upserted tables."""
