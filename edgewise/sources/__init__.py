"""Inputs and outputs: the follow feed, edge-list text files and result writers."""
