"""Viewer behaviour: daily and total scores, exposures, activity and previously seen titles."""
