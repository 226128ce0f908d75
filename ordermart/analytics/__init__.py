"""Reports on sales, items, affiliates, promotions, fulfilment and history.

As in ``plans``, each module defines ``DataFrame`` transformations first and queries last. ``lines``
always means current order lines, ``paid_lines`` the paid subset, and ``deals`` the result of
``compute_net_settlements``. Facts are aggregated before applying window functions, so a window
partition for a shop, item or affiliate has one row per day or month, regardless of sales volume.
"""
