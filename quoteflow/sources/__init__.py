"""Readers: stored tables, CSV landings, watched folders and topics."""
