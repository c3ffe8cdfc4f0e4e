"""The plant reports, their measures, and the views built on them."""
