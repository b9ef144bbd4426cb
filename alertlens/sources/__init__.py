"""Readers: landed tables, bus records (Kafka or a folder stand-in), search
pages and the labelled training export. Every reader declares its schema."""
