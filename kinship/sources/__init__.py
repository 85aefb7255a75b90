"""Readers: tables, CSV objects, warehouse tables, object listings, custom sources."""
