"""DataFrame-to-DataFrame operators. They share these column names:

* points: ``model_key``, ``point_id`` (the sort key within a model) and ``features``
* centers: ``model_key``, ``center_id``, ``center`` and, where needed, ``weight``
* centroids: ``model_key``, ``cluster_id`` and ``centroid``

A *center* is an input point selected by an online model and is never updated. A *centroid* is a
cluster mean.
"""
