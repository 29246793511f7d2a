"""Incremental jobs over shipment records arriving as a stream."""
