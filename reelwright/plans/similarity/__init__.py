"""Title-to-title similarity lists and the detail page that shows them."""
