"""Readers: stored line tables, raw tab-separated pastes, the allow-list and outbox manifests."""
