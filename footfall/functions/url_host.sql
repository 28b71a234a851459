regexp_extract(
    $input,
    '^(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([A-Za-z0-9_-]+(?:[.][A-Za-z0-9_-]+)+)(?:[:/?#]|$)',
    1
)
