"""Writers: document collections, CSV folders and plain text lines."""
