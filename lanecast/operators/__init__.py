"""Relational operators over shipment tables."""
