from patronlens.cli import main

raise SystemExit(main())
