WITH ${grown_stores}
FROM (${build_mart})
